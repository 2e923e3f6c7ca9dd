-- Every comment dump line with its reject reason (NULL when accepted) and typed columns, in DuckDB.
-- Reference statement for the Spark parser in dumps.py; JSON kinds come from json_type.
WITH src AS (
  SELECT dump_file, line_no, line,
         regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM comment_dump
), checked AS (
  SELECT dump_file, line_no, line, t, left(t, 1) = '{' AND coalesce(json_valid(t), false) AS ok FROM src
), obj AS (
  SELECT dump_file, line_no, line, ok, CASE WHEN ok THEN t::JSON END AS o FROM checked
), kinds AS (
  SELECT dump_file, line_no, line, ok,
    CASE WHEN json_type(o, '$.id') IS NULL THEN 'missing' WHEN json_type(o, '$.id') = 'NULL' THEN 'null' WHEN json_type(o, '$.id') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.id') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.id') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_id,
    json_extract_string(o, '$.id') AS s_id,
    CASE WHEN json_type(o, '$.author') IS NULL THEN 'missing' WHEN json_type(o, '$.author') = 'NULL' THEN 'null' WHEN json_type(o, '$.author') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.author') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.author') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.author') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_author,
    json_extract_string(o, '$.author') AS s_author,
    CASE WHEN json_type(o, '$.body') IS NULL THEN 'missing' WHEN json_type(o, '$.body') = 'NULL' THEN 'null' WHEN json_type(o, '$.body') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.body') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.body') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.body') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_body,
    json_extract_string(o, '$.body') AS s_body,
    CASE WHEN json_type(o, '$.gilded') IS NULL THEN 'missing' WHEN json_type(o, '$.gilded') = 'NULL' THEN 'null' WHEN json_type(o, '$.gilded') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.gilded') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.gilded') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.gilded') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_gilded,
    json_extract_string(o, '$.gilded') AS s_gilded,
    CASE WHEN json_type(o, '$.created_utc') IS NULL THEN 'missing' WHEN json_type(o, '$.created_utc') = 'NULL' THEN 'null' WHEN json_type(o, '$.created_utc') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.created_utc') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.created_utc') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_created_utc,
    json_extract_string(o, '$.created_utc') AS s_created_utc,
    CASE WHEN json_type(o, '$.link_id') IS NULL THEN 'missing' WHEN json_type(o, '$.link_id') = 'NULL' THEN 'null' WHEN json_type(o, '$.link_id') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.link_id') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.link_id') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.link_id') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_link_id,
    json_extract_string(o, '$.link_id') AS s_link_id,
    CASE WHEN json_type(o, '$.parent_id') IS NULL THEN 'missing' WHEN json_type(o, '$.parent_id') = 'NULL' THEN 'null' WHEN json_type(o, '$.parent_id') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.parent_id') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.parent_id') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.parent_id') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_parent_id,
    json_extract_string(o, '$.parent_id') AS s_parent_id,
    CASE WHEN json_type(o, '$.subreddit') IS NULL THEN 'missing' WHEN json_type(o, '$.subreddit') = 'NULL' THEN 'null' WHEN json_type(o, '$.subreddit') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.subreddit') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.subreddit') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.subreddit') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_subreddit,
    json_extract_string(o, '$.subreddit') AS s_subreddit,
    CASE WHEN json_type(o, '$.subreddit_id') IS NULL THEN 'missing' WHEN json_type(o, '$.subreddit_id') = 'NULL' THEN 'null' WHEN json_type(o, '$.subreddit_id') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.subreddit_id') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.subreddit_id') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.subreddit_id') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_subreddit_id,
    json_extract_string(o, '$.subreddit_id') AS s_subreddit_id,
    CASE WHEN json_type(o, '$.distinguished') IS NULL THEN 'missing' WHEN json_type(o, '$.distinguished') = 'NULL' THEN 'null' WHEN json_type(o, '$.distinguished') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.distinguished') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.distinguished') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.distinguished') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_distinguished,
    json_extract_string(o, '$.distinguished') AS s_distinguished,
    CASE WHEN json_type(o, '$.permalink') IS NULL THEN 'missing' WHEN json_type(o, '$.permalink') = 'NULL' THEN 'null' WHEN json_type(o, '$.permalink') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.permalink') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.permalink') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.permalink') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_permalink,
    json_extract_string(o, '$.permalink') AS s_permalink,
    CASE WHEN json_type(o, '$.score') IS NULL THEN 'missing' WHEN json_type(o, '$.score') = 'NULL' THEN 'null' WHEN json_type(o, '$.score') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.score') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.score') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.score') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_score,
    json_extract_string(o, '$.score') AS s_score
  FROM obj
), conv AS (
  SELECT dump_file, line_no, line, ok, s_parent_id, s_link_id,
    CASE WHEN k_id IN ('string', 'integer') THEN CASE WHEN regexp_matches(regexp_extract(s_id, '[^_]*$'), '^[0-9A-Za-z]{1,12}$') THEN list_reduce(list_transform(string_split(lower(regexp_extract(s_id, '[^_]*$')), ''), lambda ch: instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1), lambda acc, d: acc * 36 + d) END END AS x_id,
    k_id IN ('missing', 'null') AS m_id,
    false AS n_id,
    CASE WHEN k_author = 'string' THEN s_author END AS x_author,
    k_author IN ('missing', 'null') AS m_author,
    false AS n_author,
    CASE WHEN k_body = 'string' THEN s_body END AS x_body,
    k_body IN ('missing', 'null') AS m_body,
    false AS n_body,
    CASE WHEN k_gilded = 'integer' THEN TRY_CAST(s_gilded AS INTEGER) WHEN k_gilded = 'boolean' THEN CASE WHEN s_gilded = 'true' THEN 1 ELSE 0 END END AS x_gilded,
    k_gilded IN ('missing', 'null') AS m_gilded,
    false AS n_gilded,
    CASE WHEN (CASE WHEN k_created_utc = 'integer' THEN TRY_CAST(s_created_utc AS BIGINT) WHEN k_created_utc = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_created_utc AS DOUBLE)) AS BIGINT) WHEN k_created_utc = 'string' AND regexp_matches(s_created_utc, '^[0-9]+$') THEN TRY_CAST(s_created_utc AS BIGINT) END) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((CASE WHEN k_created_utc = 'integer' THEN TRY_CAST(s_created_utc AS BIGINT) WHEN k_created_utc = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_created_utc AS DOUBLE)) AS BIGINT) WHEN k_created_utc = 'string' AND regexp_matches(s_created_utc, '^[0-9]+$') THEN TRY_CAST(s_created_utc AS BIGINT) END) * 1000000) END AS x_created_utc,
    k_created_utc IN ('missing', 'null') AS m_created_utc,
    false AS n_created_utc,
    CASE WHEN k_link_id = 'string' THEN CASE WHEN regexp_matches(regexp_extract(s_link_id, '[^_]*$'), '^[0-9A-Za-z]{1,12}$') THEN list_reduce(list_transform(string_split(lower(regexp_extract(s_link_id, '[^_]*$')), ''), lambda ch: instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1), lambda acc, d: acc * 36 + d) END END AS x_link_id,
    k_link_id IN ('missing', 'null') AS m_link_id,
    false AS n_link_id,
    CASE WHEN k_parent_id = 'string' THEN CASE WHEN regexp_matches(regexp_extract(s_parent_id, '[^_]*$'), '^[0-9A-Za-z]{1,12}$') THEN list_reduce(list_transform(string_split(lower(regexp_extract(s_parent_id, '[^_]*$')), ''), lambda ch: instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1), lambda acc, d: acc * 36 + d) END END AS x_parent_id,
    k_parent_id IN ('missing', 'null') AS m_parent_id,
    false AS n_parent_id,
    CASE WHEN k_subreddit = 'string' THEN s_subreddit END AS x_subreddit,
    k_subreddit IN ('missing', 'null') AS m_subreddit,
    false AS n_subreddit,
    CASE WHEN k_subreddit_id = 'string' THEN CASE WHEN regexp_matches(regexp_extract(s_subreddit_id, '[^_]*$'), '^[0-9A-Za-z]{1,12}$') THEN list_reduce(list_transform(string_split(lower(regexp_extract(s_subreddit_id, '[^_]*$')), ''), lambda ch: instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1), lambda acc, d: acc * 36 + d) END END AS x_subreddit_id,
    k_subreddit_id IN ('missing', 'null') AS m_subreddit_id,
    false AS n_subreddit_id,
    CASE WHEN k_distinguished = 'string' THEN s_distinguished END AS x_distinguished,
    false AS m_distinguished,
    k_distinguished IN ('missing', 'null') AS n_distinguished,
    CASE WHEN k_permalink = 'string' THEN s_permalink END AS x_permalink,
    false AS m_permalink,
    k_permalink IN ('missing', 'null') AS n_permalink,
    CASE WHEN k_score IN ('missing', 'null') THEN CAST(0 AS INTEGER) WHEN k_score = 'boolean' THEN CASE WHEN s_score = 'false' THEN CAST(0 AS INTEGER) END WHEN k_score = 'integer' THEN TRY_CAST(s_score AS INTEGER) WHEN k_score = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_score AS DOUBLE)) AS INTEGER) WHEN k_score = 'string' AND s_score = '' THEN CAST(0 AS INTEGER) WHEN k_score = 'string' AND regexp_matches(s_score, '^[+-]?[0-9]+$') THEN TRY_CAST(s_score AS INTEGER) END AS x_score,
    false AS m_score,
    false AS n_score
  FROM kinds
)
SELECT dump_file, line_no, line,
  CASE WHEN NOT ok THEN 'not_json' WHEN m_id OR m_author OR m_body OR m_gilded OR m_created_utc OR m_link_id OR m_parent_id OR m_subreddit OR m_subreddit_id OR m_distinguished OR m_permalink OR m_score THEN 'missing'
       WHEN (x_id IS NULL AND NOT n_id) OR (x_author IS NULL AND NOT n_author) OR (x_body IS NULL AND NOT n_body) OR (x_gilded IS NULL AND NOT n_gilded) OR (x_created_utc IS NULL AND NOT n_created_utc) OR (x_link_id IS NULL AND NOT n_link_id) OR (x_parent_id IS NULL AND NOT n_parent_id) OR (x_subreddit IS NULL AND NOT n_subreddit) OR (x_subreddit_id IS NULL AND NOT n_subreddit_id) OR (x_distinguished IS NULL AND NOT n_distinguished) OR (x_permalink IS NULL AND NOT n_permalink) OR (x_score IS NULL AND NOT n_score) THEN 'bad_value' END AS reason,
  x_id AS id,
  x_author AS author,
  x_distinguished AS distinguished,
  replace(x_body, chr(0), '') AS text,
  x_gilded AS gilded,
  x_created_utc AS created,
  x_permalink AS permalink,
  x_score AS score,
  x_link_id AS post_id,
  coalesce(regexp_matches(replace(x_body, chr(0), ''), '>!([^\n\r\x{85}\x{2028}\x{2029}]+?)!<|\[([^\[\]]*)\]\([/#]spoiler\)|\[([^\[\]]*)\]\([/#](?:spoiler|s)[ \t\n\x0B\f\r]+(?:"([^"]*)"|([^)]*))\)'), false) AS contains_spoiler,
  CASE WHEN s_parent_id = s_link_id THEN NULL ELSE x_parent_id END AS parent_comment_id,
  x_subreddit AS subreddit,
  x_subreddit_id AS subreddit_id
FROM conv
