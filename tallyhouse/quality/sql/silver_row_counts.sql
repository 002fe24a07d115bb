-- uses: feed_names, line_fates
SELECT source_dataset, count(fate) AS read_lines,
       count(*) FILTER (fate = 'rejected') AS rejected_lines, count(winner) AS valid_lines,
       count(*) FILTER (fate = 'duplicate' AND winner = source_dataset) AS dropped_for_same_feed,
       count(*) FILTER (winner <> source_dataset) AS dropped_for_other_feed,
       count(*) FILTER (fate = 'booked') AS kept_lines
FROM feed_names LEFT JOIN line_fates USING (source_dataset) GROUP BY source_dataset
