"""DuckDB reference queries for the exactly reproducible parts of the corpus job outputs."""

URL_VERDICTS = """
    WITH rules(verdict, host, path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
               ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'),
               ('block', 'net', '/fr/')),
    addresses AS (
        SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
               split_part(split_part(rest, '#', 1), '?', 1) AS address,
               translate(split_part(address, '/', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               address[length(host) + 1:] AS path
        FROM pages)
    SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses AS a
    LEFT JOIN rules AS r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

LICENSE_PHRASES = r"""
    WITH phrases(label, phrase) AS (
        VALUES ('mit', 'under the mit license '), ('apache-2', 'apache license version 2 '),
               ('cc-by-nc', 'cc by nc ')),
    texts AS (
        SELECT doc_id, regexp_extract_all(
                   translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    runs AS (
        SELECT doc_id, start, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)),
    places AS (FROM runs JOIN phrases ON starts_with(run, phrase))
    SELECT doc_id, n_words, count(start) AS n_base,
           min(start) AS first_word, max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
    GROUP BY ALL"""

EXACT_COPIES = r"""
    WITH digests AS (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first(doc_id) OVER (copies ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
    FROM digests WINDOW copies AS (PARTITION BY text_sha256)"""
