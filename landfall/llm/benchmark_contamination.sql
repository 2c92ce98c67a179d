-- The words of each document that lie in ten consecutive words of a benchmark item, or in a whole shorter item.
WITH lowered AS (
  SELECT doc_id, item_id::VARCHAR AS item_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), split AS (
  SELECT doc_id, item_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered
), phrases AS (
  SELECT item_id, unnest([words[place:place + 9] FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
  FROM split
  WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
  SELECT doc_id, place, list(word) OVER ahead AS passage
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE doc_id IS NOT NULL)
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
  SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS place
  FROM (SELECT doc_id, place, passage[:size] AS phrase FROM passages, (SELECT DISTINCT len(phrase) AS size FROM phrases))
  JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
