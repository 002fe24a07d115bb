"""Identify licences by the digest of their normalised text.

Normalisation follows the SPDX matching guidelines: case, whitespace, punctuation, comment markers,
list numbers, copyright lines and spelling variants are ignored. Any other change alters the
digest, so a modified licence never matches the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts, sanitize_text
from tallyhouse.llm.known_licences import known_licences
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise

# Maps each spelling variant to its canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LEADING_PUNCTUATION = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    rf"(?:©|\(c\)\h*+\d{{4}}|copyright:?\h*+(?:©|\(c\)|\d{{4}}|[<\[]y))[^\n]*+"
    rf"(?:\n{_LEADING_PUNCTUATION}all rights reserved{_LEADING_PUNCTUATION}$)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h]|i{1,3})[.)](?=\h)"
_IGNORABLE_PREFIX = rf"(?md)^{_LEADING_PUNCTUATION}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_WORD_OR_LINE_END = r"[a-z0-9\p{L}\p{N}]++|\n"


def canonical_lines(text: Column) -> Column:
    """Normalise text to newlines, digits and lowercase letters, using canonical spellings."""
    lines = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    cleaned = F.replace(
        F.regexp_replace(lines, _IGNORABLE_PREFIX, ""), F.lit("&"), F.lit(" and ")
    )
    spelling_map = F.create_map(
        *(F.lit(word) for pair in SPELLINGS.items() for word in pair)
    )
    words = F.transform(
        F.regexp_extract_all(cleaned, F.lit(_WORD_OR_LINE_END), 0),
        lambda word: F.when(word.isin(*SPELLINGS), spelling_map[word]).otherwise(word),
    )
    return F.array_join(words, "")


def digest(lines: Column) -> Column:
    """Return the SHA-256 of `canonical_lines` output, ignoring line breaks."""
    joined = F.replace(lines, F.lit("\n"), F.lit(""))
    return F.sha2(
        F.replace(joined, F.lit("copyrightowner"), F.lit("copyrightholder")), 256
    )


def licence_digests(known_df: DataFrame) -> DataFrame:
    """Return distinct (`digest`, `licence`) pairs, skipping texts that normalise to blank."""
    lines_df = known_df.select(
        "licence", canonical_lines(sanitize_text()).alias("lines")
    )
    valid_df = lines_df.filter(
        F.col("lines").rlike(r"[^\n]") & F.col("licence").isNotNull()
    )
    return valid_df.select(digest(F.col("lines")).alias("digest"), "licence").distinct()


def scan_licences(docs: DataFrame, known_df: DataFrame | None = None) -> DataFrame:
    """Match each document's full text against `known_df` (`licence`, `text`) by digest.

    Most documents only contain a notice, so each paragraph and line is matched as well. The known
    digests are broadcast if they fit the session's threshold; otherwise the join is salted.

    Returns `doc_id`, the canonical `digest` of the full text, the `licence` it matches (or null),
    and the sorted `licences` matched by the full text, a paragraph or a line. If several licences
    share a text, `licence` is the one that sorts first.

    Null or empty text matches nothing, and long text is not truncated. Rows with the same id and
    text count as one document, even if the id is null. Empty input yields empty output.
    """
    known_df = known_licences(docs.sparkSession) if known_df is None else known_df
    lines = F.col("lines")
    segments = F.array_union(F.split(lines, "\n\n"), F.split(lines, "\n"))
    segments_df = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, canonical_lines(F.col("text")).alias("lines"))
        .select(
            *DOCUMENT_KEY,
            F.posexplode(F.concat(F.array(lines), segments)).alias("at", "unit"),
        )
        .withColumns({"is_entire": F.col("at") == 0, "digest": digest(F.col("unit"))})
        .drop("at", "unit")
    )
    return (
        salted_join(
            segments_df,
            materialise(licence_digests(known_df).coalesce(1)),
            ["digest"],
            "left",
        )
        .filter("is_entire OR licence IS NOT NULL")
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.min(F.when(F.col("is_entire"), F.col("digest"))).alias("digest"),
            F.min(F.when(F.col("is_entire"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
        .drop("text_hash")
    )
