"""DuckDB SQL equivalents of two of the jobs, written against views named after the input tables."""

REPEATED_WINDOW_DIGESTS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start, array_to_string(words[start : start + 34], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - 33)) AS start FROM split)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM windows WHERE phrase IN (SELECT phrase FROM windows GROUP BY phrase HAVING count(*) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_LEAKS = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), texts AS (
    SELECT *, row_number() OVER () AS text_no FROM (
        SELECT * FROM split WHERE NOT is_item
        UNION ALL SELECT true, min(id), words FROM split WHERE is_item GROUP BY words
    ) WHERE len(words) > 0
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, text_no, array_to_string(words[start : start + width - 1], ' ') AS shingle
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts, widths WHERE NOT is_item OR width = least(len(words), 5)
    )
), contained AS (
    SELECT docs.id AS doc_id, items.id AS item_id, count(*) / items.size AS containment
    FROM (SELECT *, count(*) OVER (PARTITION BY text_no) AS size FROM shingles WHERE is_item) AS items
    JOIN shingles AS docs ON docs.shingle = items.shingle AND NOT docs.is_item
    GROUP BY docs.id, items.id, items.text_no, items.size HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       first(item_id ORDER BY containment DESC, item_id NULLS FIRST) AS item_id, max(containment) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
"""
