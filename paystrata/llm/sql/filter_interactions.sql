-- uses: document_words
WITH judged AS (
    SELECT
        coalesce(lang, '') AS part, quality, toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * list_unique(words) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(split.text, '[A-Z]')) > 3 * length(split.text), 'C', ''),
            if(regexp_matches(split.text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY split.text), 'E', '')) AS fails
    FROM document_words AS split JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
),
fates AS (
    SELECT
        *,
        filter_order[step] AS filter_name,
        contains(fails, filter_name) AS fails_here,
        translate(fails, left(filter_order, step - 1), '') != fails AS is_gone
    FROM judged, steps
)
SELECT
    part, filter_order, step,
    count(*) FILTER (NOT fails_here AND NOT is_gone) AS kept,
    count(*) FILTER (fails_here AND NOT is_gone) AS removed,
    count(*) FILTER (fails_here AND is_gone) AS redundant,
    count(*) FILTER (fails = filter_name) AS unique_fails,
    count(*) FILTER (fails_here AND NOT is_gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails_here AND NOT is_gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley,
    filter_name
FROM fates
GROUP BY part, filter_order, step, filter_name
