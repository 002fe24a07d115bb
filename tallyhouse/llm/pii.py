"""Detect PII by bootstrapping context patterns from rule-based matches.

Based on Agichtein and Gravano, "Snowball" (2000). Matches from `pii_rules` are the seeds. Seeds and
all other identifier-like tokens are instances, and the words around an instance form its patterns.
A pattern is trusted if most of its instances are, and propagates its confidence to the rest, which
may in turn support further patterns. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    replace_document_spans,
)
from tallyhouse.llm.expressions import encode_utf32, count_below, slice_utf32, let, span
from tallyhouse.llm.pii_rules import RULES, Rule
from tallyhouse.operators.joins import join_null_safe, salted_join
from tallyhouse.storage.scratch import iterate, materialise, materialise_with_cleanup

LEARNED_KIND = "identifier"
PII_KINDS = [*(rule.kind for rule in RULES), LEARNED_KIND]

# Six or more characters: groups of digits, or one token with a digit, an at sign or an underscore.
_DIGIT_GROUPS = r"\(?[0-9][0-9 ().-]{4,38}[0-9](?![.@/-]?\w)"
_TOKEN = r"(?=[A-Za-z.+/-]*+[0-9@_])[\w@][\w.@+/-]{4,}\w"
_CANDIDATE_RULE = Rule(
    LEARNED_KIND, "[0-9@_]", rf"(?<![\w.@+/-])(?:{_DIGIT_GROUPS}|{_TOKEN})"
)
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation.

    A pattern's confidence is sum(confidence) / (count + 1) over its distinct instances. It is
    trusted if that reaches `min_confidence` and at least `min_support` instances have a confidence.
    A non-seed instance takes the confidence of its best trusted pattern. Propagation runs
    `iterations` times.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def _exclude_seed_overlaps(candidates: Column, seeds: Column) -> Column:
    """Drop candidates that overlap a seed.

    A candidate has no overlap if the number of seeds starting before its end equals the number
    ending at or before its start.
    """
    n_started = let(
        F.sort_array(seeds["start"]),
        lambda starts: count_below(starts, candidates["end"]),
    )
    inclusive_ends = F.sort_array(F.transform(seeds["end"], lambda end: end - 1))
    n_ended = let(inclusive_ends, lambda ends: count_below(ends, candidates["start"]))
    is_disjoint = F.zip_with(n_started, n_ended, lambda a, b: a == b)
    return F.array_compact(
        F.zip_with(candidates, is_disjoint, lambda c, keep: F.when(keep, c))
    )


def _add_context_patterns(code_points: Column, mention: Column) -> Column:
    """Return the mention with its value hashed as `instance`, plus its context `patterns`."""
    start, end = mention["start"], mention["end"]

    def extract_words(lo: Column, hi: Column) -> Column:
        return F.regexp_extract_all(
            F.lower(slice_utf32(code_points, lo, hi)), F.lit(r"\p{L}+"), 0
        )

    def build_patterns(left: Column, right: Column) -> Column:
        second_last = F.try_element_at(left, F.lit(-2))
        last = F.try_element_at(left, F.lit(-1))
        return F.array(
            F.concat(last, F.lit(" _")),
            F.concat(second_last, F.lit(" "), last, F.lit(" _")),
            F.concat(last, F.lit(" _ "), F.get(right, 0)),
            F.concat(F.lit("_ "), F.get(right, 0), F.lit(" "), F.get(right, 1)),
        )

    patterns = let(
        extract_words(start - _CONTEXT_CHARACTERS, start),
        lambda left: let(
            extract_words(end, end + _CONTEXT_CHARACTERS),
            lambda right: build_patterns(left, right),
        ),
    )
    kind = mention["kind"]
    instance = F.xxhash64(F.lower(mention["value"]))
    return span(
        start, end, kind=kind, instance=instance, patterns=F.array_compact(patterns)
    )


def scan_mentions(docs: DataFrame) -> DataFrame:
    """Scan the texts once and materialise each row's seeds and candidates as `mentions`."""
    text = F.col("text")

    def add_candidates(seeds: Column) -> Column:
        candidates = let(
            _CANDIDATE_RULE.spans(text),
            lambda spans: _exclude_seed_overlaps(spans, seeds),
        )
        return F.concat(seeds, candidates)

    def add_context(mentions: Column) -> Column:
        code_points = F.when(F.size(mentions) > 0, encode_utf32(text))
        return let(
            code_points,
            lambda encoded: F.transform(
                mentions, lambda m: _add_context_patterns(encoded, m)
            ),
        )

    seeds = F.concat(*(rule.spans(text) for rule in RULES))
    mentions = let(let(seeds, add_candidates), add_context)
    mentions_or_empty = F.when(text.rlike(_CANDIDATE_RULE.clue), mentions).otherwise(
        F.array()
    )
    return materialise(
        select_keyed_texts(docs).select(
            *DOCUMENT_KEY, mentions_or_empty.alias("mentions")
        )
    )


def build_pattern_graph(scanned_df: DataFrame) -> DataFrame:
    """Return distinct (`pattern`, `instance`) edges, so duplicate texts add no evidence."""
    mentions_df = scanned_df.select(F.inline("mentions"))
    edges_df = mentions_df.select(F.explode("patterns").alias("pattern"), "instance")
    return materialise(edges_df.distinct())


def find_trusted_patterns(
    edges_df: DataFrame, instances_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return trusted (`pattern`, `support`, `confidence`) rows, given instance confidences."""
    confidence = F.sum("confidence") / (F.count("*") + 1)
    return (
        salted_join(edges_df, instances_df, ["instance"], "left")
        .groupBy("pattern")
        .agg(F.count("confidence").alias("support"), confidence.alias("confidence"))
        .filter(F.col("support") >= config.min_support)
        # Round so that floating-point summation order cannot affect values at the threshold.
        .filter(F.round("confidence", 9) >= config.min_confidence)
    )


def find_trusted_instances(scanned_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return (`instance`, `confidence`) for seeds and instances reached via trusted patterns."""
    edges_df = build_pattern_graph(scanned_df)
    rule_matches_df = scanned_df.select(F.inline("mentions")).filter(
        F.col("kind") != LEARNED_KIND
    )
    seeds_df = materialise(
        rule_matches_df.select("instance", F.lit(1.0).alias("confidence")).distinct()
    )

    def propagate(instances_df: DataFrame) -> DataFrame:
        patterns_df = materialise(find_trusted_patterns(edges_df, instances_df, config))
        matched_df = salted_join(edges_df, patterns_df, ["pattern"]).select(
            seeds_df.columns
        )
        return (
            matched_df.union(seeds_df)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )

    return iterate(
        seeds_df, propagate, until=lambda _, iteration: iteration == config.iterations
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start position, then by the order of `PII_KINDS`."""

    def add_sort_key(match: Column) -> Column:
        rank = F.array_position(F.lit(PII_KINDS), match["kind"])
        pii_span = span(match["start"], match["end"], kind=match["kind"])
        return F.struct(
            match["start"].alias("start"), rank.alias("rank"), pii_span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def find_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Return the `DOCUMENT_KEY` and PII `spans` for each row.

    Each span has a `start`, an exclusive `end` and a `kind` from `PII_KINDS`. Positions are code
    point offsets into the full text. Spans from different rules may overlap, and those with the
    same start follow the order of `PII_KINDS`; learned spans never overlap another span.

    Null or empty text has no spans. Null ids and duplicate rows are preserved, and duplicates add
    no evidence. Nothing is learned without seeds. Empty input yields empty output.
    """
    scanned_df = scan_mentions(docs)
    trusted_df = materialise_with_cleanup(
        docs.sparkSession, lambda: find_trusted_instances(scanned_df, config)
    )
    candidates_df = scanned_df.select(*DOCUMENT_KEY, F.inline("mentions")).filter(
        F.col("kind") == LEARNED_KIND
    )
    learned_spans_df = (
        salted_join(
            candidates_df.drop("patterns"), trusted_df, ["instance"], "left_semi"
        )
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end", "kind")).alias("learned"))
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"] != LEARNED_KIND),
        lambda mention: span(mention["start"], mention["end"], kind=mention["kind"]),
    )
    rule_spans_df = scanned_df.select(*DOCUMENT_KEY, rule_spans.alias("by_rule"))
    spans = _sort_spans(F.concat("by_rule", F.coalesce("learned", F.array())))
    joined_df = join_null_safe(rule_spans_df, learned_spans_df, DOCUMENT_KEY, "left")
    return joined_df.select(*DOCUMENT_KEY, spans.alias("spans"))


def redact(
    docs: DataFrame, spans_df: DataFrame, placeholder: str = "[PII]"
) -> DataFrame:
    """Replace the spans from `find_pii` with `placeholder`, preserving all rows and columns."""
    return replace_document_spans(docs, spans_df, placeholder)
