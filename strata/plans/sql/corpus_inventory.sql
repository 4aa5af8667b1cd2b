-- Per corpus: files, supported files, instruction files, bytes, invalid UTF-8 text files, repeated contents.
WITH f AS (
    SELECT corpus, regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/', '') AS key, length, content
    FROM doc_files
),
g AS (
    SELECT *, lower(regexp_extract(key, '\.([^./]+)$', 1)) AS ext,
           row_number() OVER (PARTITION BY corpus, content ORDER BY key) AS copy_no
    FROM f
)
SELECT corpus,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE ext IN ('pdf', 'docx', 'doc', 'txt', 'md')) AS BIGINT) AS supported_files,
       CAST(count(*) FILTER (WHERE lower(key) LIKE '%contextualizacao.txt') AS BIGINT) AS instruction_files,
       CAST(sum(length) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE ext IN ('txt', 'md') AND try(decode(content)) IS NULL) AS BIGINT) AS bad_utf8_files,
       CAST(count(*) FILTER (WHERE copy_no > 1) AS BIGINT) AS repeated_files
FROM g GROUP BY corpus
