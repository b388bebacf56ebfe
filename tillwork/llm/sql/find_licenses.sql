-- The columns that describe the pinned phrases.
WITH split AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), found AS (
  SELECT doc_id, len(words) AS n_words,
         [place FOR place IN [{'start': i - 1, 'label': CASE
            WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
          END} FOR i IN range(1, len(words) + 1)] IF place.label IS NOT NULL] AS places
  FROM split
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ','), '') AS base_labels
FROM found
