-- Every post dump line with its reject reason (NULL when accepted) and typed columns, in DuckDB.
-- Reference statement for the Spark parser in dumps.py; JSON kinds come from json_type.
WITH src AS (
  SELECT dump_file, line_no, line,
         regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM post_dump
), checked AS (
  SELECT dump_file, line_no, line, t, left(t, 1) = '{' AND coalesce(json_valid(t), false) AS ok FROM src
), obj AS (
  SELECT dump_file, line_no, line, ok, CASE WHEN ok THEN t::JSON END AS o FROM checked
), kinds AS (
  SELECT dump_file, line_no, line, ok,
    CASE WHEN json_type(o, '$.id') IS NULL THEN 'missing' WHEN json_type(o, '$.id') = 'NULL' THEN 'null' WHEN json_type(o, '$.id') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.id') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.id') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_id,
    json_extract_string(o, '$.id') AS s_id,
    CASE WHEN json_type(o, '$.url') IS NULL THEN 'missing' WHEN json_type(o, '$.url') = 'NULL' THEN 'null' WHEN json_type(o, '$.url') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.url') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.url') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.url') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_url,
    json_extract_string(o, '$.url') AS s_url,
    CASE WHEN json_type(o, '$.permalink') IS NULL THEN 'missing' WHEN json_type(o, '$.permalink') = 'NULL' THEN 'null' WHEN json_type(o, '$.permalink') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.permalink') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.permalink') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.permalink') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_permalink,
    json_extract_string(o, '$.permalink') AS s_permalink,
    CASE WHEN json_type(o, '$.created_utc') IS NULL THEN 'missing' WHEN json_type(o, '$.created_utc') = 'NULL' THEN 'null' WHEN json_type(o, '$.created_utc') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.created_utc') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.created_utc') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_created_utc,
    json_extract_string(o, '$.created_utc') AS s_created_utc,
    CASE WHEN json_type(o, '$.title') IS NULL THEN 'missing' WHEN json_type(o, '$.title') = 'NULL' THEN 'null' WHEN json_type(o, '$.title') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.title') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.title') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.title') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_title,
    json_extract_string(o, '$.title') AS s_title,
    CASE WHEN json_type(o, '$.selftext') IS NULL THEN 'missing' WHEN json_type(o, '$.selftext') = 'NULL' THEN 'null' WHEN json_type(o, '$.selftext') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.selftext') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.selftext') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.selftext') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_selftext,
    json_extract_string(o, '$.selftext') AS s_selftext,
    CASE WHEN json_type(o, '$.author') IS NULL THEN 'missing' WHEN json_type(o, '$.author') = 'NULL' THEN 'null' WHEN json_type(o, '$.author') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.author') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.author') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.author') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_author,
    json_extract_string(o, '$.author') AS s_author,
    CASE WHEN json_type(o, '$.link_flair_text') IS NULL THEN 'missing' WHEN json_type(o, '$.link_flair_text') = 'NULL' THEN 'null' WHEN json_type(o, '$.link_flair_text') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.link_flair_text') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.link_flair_text') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.link_flair_text') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_link_flair_text,
    json_extract_string(o, '$.link_flair_text') AS s_link_flair_text,
    CASE WHEN json_type(o, '$.subreddit') IS NULL THEN 'missing' WHEN json_type(o, '$.subreddit') = 'NULL' THEN 'null' WHEN json_type(o, '$.subreddit') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.subreddit') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.subreddit') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.subreddit') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_subreddit,
    json_extract_string(o, '$.subreddit') AS s_subreddit,
    CASE WHEN json_type(o, '$.gilded') IS NULL THEN 'missing' WHEN json_type(o, '$.gilded') = 'NULL' THEN 'null' WHEN json_type(o, '$.gilded') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.gilded') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.gilded') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.gilded') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_gilded,
    json_extract_string(o, '$.gilded') AS s_gilded,
    CASE WHEN json_type(o, '$.score') IS NULL THEN 'missing' WHEN json_type(o, '$.score') = 'NULL' THEN 'null' WHEN json_type(o, '$.score') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.score') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.score') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.score') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_score,
    json_extract_string(o, '$.score') AS s_score,
    CASE WHEN json_type(o, '$.over_18') IS NULL THEN 'missing' WHEN json_type(o, '$.over_18') = 'NULL' THEN 'null' WHEN json_type(o, '$.over_18') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.over_18') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.over_18') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.over_18') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_over_18,
    json_extract_string(o, '$.over_18') AS s_over_18,
    CASE WHEN json_type(o, '$.spoiler') IS NULL THEN 'missing' WHEN json_type(o, '$.spoiler') = 'NULL' THEN 'null' WHEN json_type(o, '$.spoiler') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.spoiler') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.spoiler') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.spoiler') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_spoiler,
    json_extract_string(o, '$.spoiler') AS s_spoiler,
    CASE WHEN json_type(o, '$.subreddit_id') IS NULL THEN 'missing' WHEN json_type(o, '$.subreddit_id') = 'NULL' THEN 'null' WHEN json_type(o, '$.subreddit_id') = 'VARCHAR' THEN 'string' WHEN json_type(o, '$.subreddit_id') = 'BOOLEAN' THEN 'boolean' WHEN json_type(o, '$.subreddit_id') IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN json_type(o, '$.subreddit_id') IN ('DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS k_subreddit_id,
    json_extract_string(o, '$.subreddit_id') AS s_subreddit_id
  FROM obj
), conv AS (
  SELECT dump_file, line_no, line, ok,
    CASE WHEN k_id = 'string' THEN CASE WHEN regexp_matches(s_id, '^[0-9A-Za-z]{1,12}$') THEN list_reduce(list_transform(string_split(lower(s_id), ''), lambda ch: instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1), lambda acc, d: acc * 36 + d) END END AS x_id,
    k_id IN ('missing', 'null') AS m_id,
    false AS n_id,
    CASE WHEN k_url = 'string' THEN s_url END AS x_url,
    k_url IN ('missing', 'null') AS m_url,
    false AS n_url,
    CASE WHEN k_permalink = 'string' THEN s_permalink END AS x_permalink,
    k_permalink IN ('missing', 'null') AS m_permalink,
    false AS n_permalink,
    CASE WHEN (CASE WHEN k_created_utc = 'integer' THEN TRY_CAST(s_created_utc AS BIGINT) WHEN k_created_utc = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_created_utc AS DOUBLE)) AS BIGINT) WHEN k_created_utc = 'string' AND regexp_matches(s_created_utc, '^[0-9]+$') THEN TRY_CAST(s_created_utc AS BIGINT) END) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp((CASE WHEN k_created_utc = 'integer' THEN TRY_CAST(s_created_utc AS BIGINT) WHEN k_created_utc = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_created_utc AS DOUBLE)) AS BIGINT) WHEN k_created_utc = 'string' AND regexp_matches(s_created_utc, '^[0-9]+$') THEN TRY_CAST(s_created_utc AS BIGINT) END) * 1000000) END AS x_created_utc,
    k_created_utc IN ('missing', 'null') AS m_created_utc,
    false AS n_created_utc,
    CASE WHEN k_title = 'missing' THEN '' WHEN k_title = 'string' THEN s_title END AS x_title,
    k_title = 'null' AS m_title,
    false AS n_title,
    CASE WHEN k_selftext = 'missing' THEN '' WHEN k_selftext = 'string' THEN s_selftext END AS x_selftext,
    k_selftext = 'null' AS m_selftext,
    false AS n_selftext,
    CASE WHEN k_author = 'string' THEN s_author END AS x_author,
    false AS m_author,
    k_author IN ('missing', 'null') AS n_author,
    CASE WHEN k_link_flair_text = 'string' THEN s_link_flair_text END AS x_link_flair_text,
    false AS m_link_flair_text,
    k_link_flair_text IN ('missing', 'null') AS n_link_flair_text,
    CASE WHEN k_subreddit = 'string' THEN s_subreddit END AS x_subreddit,
    false AS m_subreddit,
    k_subreddit IN ('missing', 'null') AS n_subreddit,
    CASE WHEN k_gilded IN ('missing', 'null') THEN CAST(0 AS INTEGER) WHEN k_gilded = 'boolean' THEN CASE WHEN s_gilded = 'false' THEN CAST(0 AS INTEGER) END WHEN k_gilded = 'integer' THEN TRY_CAST(s_gilded AS INTEGER) WHEN k_gilded = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_gilded AS DOUBLE)) AS INTEGER) WHEN k_gilded = 'string' AND s_gilded = '' THEN CAST(0 AS INTEGER) WHEN k_gilded = 'string' AND regexp_matches(s_gilded, '^[+-]?[0-9]+$') THEN TRY_CAST(s_gilded AS INTEGER) END AS x_gilded,
    false AS m_gilded,
    false AS n_gilded,
    CASE WHEN k_score IN ('missing', 'null') THEN CAST(0 AS BIGINT) WHEN k_score = 'boolean' THEN CASE WHEN s_score = 'false' THEN CAST(0 AS BIGINT) END WHEN k_score = 'integer' THEN TRY_CAST(s_score AS BIGINT) WHEN k_score = 'number' THEN TRY_CAST(trunc(TRY_CAST(s_score AS DOUBLE)) AS BIGINT) WHEN k_score = 'string' AND s_score = '' THEN CAST(0 AS BIGINT) WHEN k_score = 'string' AND regexp_matches(s_score, '^[+-]?[0-9]+$') THEN TRY_CAST(s_score AS BIGINT) END AS x_score,
    false AS m_score,
    false AS n_score,
    CASE WHEN k_over_18 IN ('missing', 'null') THEN false WHEN k_over_18 = 'boolean' THEN s_over_18 = 'true' END AS x_over_18,
    false AS m_over_18,
    false AS n_over_18,
    CASE WHEN k_spoiler IN ('missing', 'null') THEN false WHEN k_spoiler = 'boolean' THEN s_spoiler = 'true' END AS x_spoiler,
    false AS m_spoiler,
    false AS n_spoiler,
    CASE WHEN k_subreddit_id = 'string' THEN CASE WHEN regexp_matches(regexp_extract(s_subreddit_id, '[^_]*$'), '^[0-9A-Za-z]{1,12}$') THEN list_reduce(list_transform(string_split(lower(regexp_extract(s_subreddit_id, '[^_]*$')), ''), lambda ch: instr('0123456789abcdefghijklmnopqrstuvwxyz', ch) - 1), lambda acc, d: acc * 36 + d) END END AS x_subreddit_id,
    false AS m_subreddit_id,
    (k_subreddit_id IN ('missing', 'null') OR (k_subreddit_id = 'string' AND s_subreddit_id = '')) AS n_subreddit_id
  FROM kinds
)
SELECT dump_file, line_no, line,
  CASE WHEN NOT ok THEN 'not_json' WHEN m_id OR m_url OR m_permalink OR m_created_utc OR m_title OR m_selftext OR m_author OR m_link_flair_text OR m_subreddit OR m_gilded OR m_score OR m_over_18 OR m_spoiler OR m_subreddit_id THEN 'missing'
       WHEN (x_id IS NULL AND NOT n_id) OR (x_url IS NULL AND NOT n_url) OR (x_permalink IS NULL AND NOT n_permalink) OR (x_created_utc IS NULL AND NOT n_created_utc) OR (x_title IS NULL AND NOT n_title) OR (x_selftext IS NULL AND NOT n_selftext) OR (x_author IS NULL AND NOT n_author) OR (x_link_flair_text IS NULL AND NOT n_link_flair_text) OR (x_subreddit IS NULL AND NOT n_subreddit) OR (x_gilded IS NULL AND NOT n_gilded) OR (x_score IS NULL AND NOT n_score) OR (x_over_18 IS NULL AND NOT n_over_18) OR (x_spoiler IS NULL AND NOT n_spoiler) OR (x_subreddit_id IS NULL AND NOT n_subreddit_id) THEN 'bad_value' END AS reason,
  x_id AS id,
  x_title AS title,
  x_url AS url,
  replace(x_selftext, chr(0), '') AS selftext,
  x_author AS author,
  x_created_utc AS created,
  x_gilded AS gilded,
  x_link_flair_text AS flair_text,
  x_permalink AS permalink,
  x_score AS score,
  x_over_18 AS over_18,
  x_spoiler AS spoiler,
  x_subreddit AS subreddit,
  x_subreddit_id AS subreddit_id
FROM conv
