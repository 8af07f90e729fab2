"""DuckDB reference queries for the file plans."""

from tidewire.plans.shared_sql import FILE_LINES, WHITESPACE_CHARS, is_json

# A quote opens a quoted field only at the start of a record or after a comma.
_CSV_RECORD = r'(?:,?(?:"[^"]*")+|[^\r\n])(?:,(?:"[^"]*")+|[^\r\n])*'

INGEST_TEXT_LINES = f"SELECT file_id, text AS message FROM {FILE_LINES}"

INGEST_NUMBERED_JSON = (
    f"SELECT file_id, line, text FROM {FILE_LINES} WHERE file_name NOT LIKE '%.json'"
)

INGEST_FOLDER_STREAM = rf"""
SELECT file_id, file_name, file_format,
       CASE WHEN rejected THEN 0
            WHEN file_format = 'json' THEN json_array_length(file_text)
            WHEN file_format = 'csv' THEN greatest(len(regexp_extract_all(file_text, '{_CSV_RECORD}')) - 1, 0)
            ELSE len(regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) END::BIGINT AS messages,
       strlen(file_text) AS file_size, rejected
FROM (
    SELECT *, CASE WHEN file_name LIKE '%.csv' THEN 'csv' WHEN file_name LIKE '%.json' THEN 'json'
                   ELSE 'text' END AS file_format,
           file_format = 'json' AND NOT ({is_json("file_text")} AND regexp_matches(file_text, '^\s*\[')) AS rejected
    FROM source_files
)
"""

SENTENCE_WORD_TOKENS = rf"""
SELECT doc_id, sentence_no::INT AS sentence_no,
       regexp_extract_all(sentence, '[\pL\pM\pN'']+|[^{WHITESPACE_CHARS}]') AS tokens
FROM (
    SELECT doc_id, unnest(sentences) AS sentence, generate_subscripts(sentences, 1) AS sentence_no
    FROM (SELECT doc_id, regexp_extract_all(text, '(?s).*?[.!?][{WHITESPACE_CHARS}]|.+') AS sentences FROM documents)
)
WHERE len(tokens) > 0
"""
