-- DuckDB: documents kept and removed per source, order of five quality filters and step.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT doc_id, part, {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)
    } AS fails
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
failed AS (
    SELECT doc_id, part, concat(
        CASE WHEN fails.A THEN 'A' ELSE '' END, CASE WHEN fails.B THEN 'B' ELSE '' END, CASE WHEN fails.C THEN 'C' ELSE '' END,
        CASE WHEN fails.D THEN 'D' ELSE '' END, CASE WHEN fails.E THEN 'E' ELSE '' END) AS letters
    FROM failures
),
-- The step at which an order removes a document: the first of its letters that the document fails.
walked AS (
    SELECT part, filter_order, letters, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
        CASE WHEN letters = '' THEN 6 ELSE length(regexp_extract(filter_order, '^[^' || letters || ']*')) + 1 END AS gone
    FROM failed LEFT JOIN labels USING (doc_id), orders
),
counted AS (
    SELECT part, filter_order, step, substr(filter_order, step, 1) AS letter,
        count(*) FILTER (gone > step) AS kept,
        count(*) FILTER (gone = step) AS removed,
        count(*) FILTER (gone < step AND contains(letters, substr(filter_order, step, 1))) AS redundant,
        count(*) FILTER (letters = substr(filter_order, step, 1)) AS unique_fails,
        count(*) FILTER (gone = step AND good) AS good_lost,
        count(*) FILTER (gone = step AND toxic) AS toxic_lost
    FROM walked, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
    GROUP BY part, filter_order, step
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted
