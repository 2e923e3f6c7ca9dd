"""DuckDB statements of what the queries return, written independently of the
Spark code, over the input tables registered as views under their names.

Shared steps are views (``C``, ``D``, ``P``, allow-list names, eligible posts,
positives, negative pool) chained in front of each statement. Queries whose
result depends on hashing, sampling or rendering choices have no statement
here; their tests check properties instead.
"""

from __future__ import annotations

from threadmill.sqlref import chain, load

_WS = r"[ \t\n\x0B\f\r]"
# DuckDB lower-cases U+0130 to a plain "i"; Unicode's full mapping (Java's and
# Python's) gives "i" and U+0307, so that letter is mapped first.
_LOWER = "lower(replace(text, chr(304), 'i' || chr(775)))"
_TOKENS = f"list_filter(string_split_regex({_LOWER}, '{_WS}+'), lambda x: x <> '')"
_SPAN = (
    r""">!([^\n\r\x{85}\x{2028}\x{2029}]+?)!<|\[([^\[\]]*)\]\([/#]spoiler\)|"""
    r"""\[([^\[\]]*)\]\([/#](?:spoiler|s)[ \t\n\x0B\f\r]+(?:"([^"]*)"|([^)]*))\)"""
)
_COMMENT_COLS = (
    "dump_file, line_no, id, author, distinguished, text, gilded, created, permalink, score, "
    "post_id, contains_spoiler, parent_comment_id, subreddit, subreddit_id"
)
_POST_COLS = (
    "dump_file, line_no, id, title, url, selftext, author, created, gilded, flair_text, permalink, "
    "score, over_18, spoiler, subreddit, subreddit_id"
)

COMMENT_LINES = load("threadmill.sources", "comment_dump_lines.sql")
POST_LINES = load("threadmill.sources", "post_dump_lines.sql")
ACCEPTED_COMMENTS = f"SELECT {_COMMENT_COLS} FROM comment_lines WHERE reason IS NULL"
ACCEPTED_POSTS = f"SELECT {_POST_COLS} FROM post_lines WHERE reason IS NULL"
DUPLICATE_IDS = "SELECT DISTINCT id FROM c WHERE text IN (SELECT text FROM c GROUP BY text HAVING count(*) > 1)"
DEDUPLICATED = "SELECT * FROM c WHERE id NOT IN (SELECT id FROM dup_ids)"
ALLOWLIST_NAMES = (
    f"SELECT DISTINCT regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS name FROM allowlist_file "
    f"WHERE regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') <> ''"
)
ELIGIBLE_POSTS = (
    "SELECT DISTINCT id FROM p WHERE NOT spoiler AND NOT over_18 AND NOT contains(title, 'Spoiler') "
    "AND NOT contains(title, 'spoiler') AND subreddit IN (SELECT name FROM names)"
)
POSITIVES = (
    "SELECT * FROM d WHERE contains_spoiler AND author <> 'AutoModerator' "
    "AND subreddit IN (SELECT name FROM names) AND post_id IN (SELECT id FROM e)"
)
NEGATIVE_POOL = (
    "SELECT * FROM d WHERE NOT contains_spoiler "
    "AND NOT (starts_with(text, '()[') AND ends_with(text, ']') AND length(text) >= 4) "
    "AND distinguished IS NULL AND score >= 3 "
    "AND NOT (author = '[deleted]' AND text IN ('[deleted]', '[removed]')) "
    "AND author <> 'AutoModerator' AND subreddit IN (SELECT name FROM names) AND post_id IN (SELECT id FROM e)"
)
# What the logged files alone give.
LOGGED_ELIGIBLE_POSTS = ELIGIBLE_POSTS.replace(
    "WHERE", "WHERE dump_file IN (SELECT dump_file FROM ingest_log WHERE kind = 'posts') AND", 1
)
EXAMPLES = f"{POSITIVES} UNION ALL {NEGATIVE_POOL}"
LOGGED_EXAMPLES = EXAMPLES.replace("FROM d ", "FROM ld ").replace("FROM e)", "FROM le)")
COMMUNITY_AUTHORS = (
    "SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS authors, "
    "subreddit IN (SELECT name FROM names) AS listed "
    "FROM (SELECT DISTINCT subreddit, author FROM d WHERE author NOT IN ('[deleted]', 'AutoModerator'))"
)
SPOILERS_D = "SELECT * FROM d WHERE contains_spoiler"
MONTHLY_COMMUNITY = (
    "SELECT date_trunc('month', created) AS month, subreddit, count(*) AS count FROM s GROUP BY 1, 2"
)
TOP_COMMUNITIES = (
    "SELECT * FROM (SELECT month, subreddit, count, "
    "CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, subreddit) AS INTEGER) AS rank FROM mc) "
    "WHERE rank <= 5"
)
NEWEST = (
    "row_number() OVER (PARTITION BY id ORDER BY regexp_extract(dump_file, '-([0-9]{4}-[0-9]{2})-', 1) DESC, "
    "dump_file DESC, line_no DESC) AS rn"
)
LOGGED_COMMENTS = "SELECT * FROM c WHERE dump_file IN (SELECT dump_file FROM ingest_log WHERE kind = 'comments')"
LOGGED_DEDUPLICATED = (
    "SELECT * FROM lc WHERE id NOT IN "
    "(SELECT id FROM lc WHERE text IN (SELECT text FROM lc GROUP BY text HAVING count(*) > 1))"
)
# Text outside the spans, one piece more than there are spans, and what each span hides.
SPAN_PIECES = (
    f"SELECT *, string_split_regex(text, '{_SPAN}') AS pieces, list_transform("
    f"list_zip(regexp_extract_all(text, '{_SPAN}', 1), regexp_extract_all(text, '{_SPAN}', 2), "
    f"regexp_extract_all(text, '{_SPAN}', 4), regexp_extract_all(text, '{_SPAN}', 5)), "
    "lambda g: coalesce(g[1], '') || coalesce(g[2], '') || coalesce(g[3], '') || coalesce(g[4], '')) AS hides "
    "FROM c WHERE contains_spoiler"
)
HIDDEN_PHRASES = (
    f"SELECT DISTINCT array_to_string({_TOKENS}, ' ') AS phrase, len({_TOKENS}) AS size "
    f"FROM (SELECT unnest(hides) AS text FROM span_pieces) WHERE len({_TOKENS}) >= 3"
)
TOKEN_SETS = f"SELECT id, list_distinct({_TOKENS}) AS ts FROM d"


def _pairs(max_distance_num: int, max_distance_den: int) -> str:
    """Brute-force pairs: every two rows with ids a < b, exact integer test."""
    inter = "len(list_intersect(x.ts, y.ts))"
    union = f"(len(x.ts) + len(y.ts) - {inter})"
    return (
        f"SELECT x.id AS id_a, y.id AS id_b, min(1 - {inter} / {union}) AS distance "
        f"FROM sets x JOIN sets y ON x.id < y.id "
        f"WHERE len(x.ts) > 0 AND len(y.ts) > 0 "
        f"AND {max_distance_den} * ({union} - {inter}) < {max_distance_num} * {union} "
        f"GROUP BY 1, 2"
    )


def _views(*names: str) -> list[tuple[str, str]]:
    table = {
        "comment_lines": COMMENT_LINES,
        "c": ACCEPTED_COMMENTS,
        "dup_ids": DUPLICATE_IDS,
        "d": DEDUPLICATED,
        "post_lines": POST_LINES,
        "p": ACCEPTED_POSTS,
        "names": ALLOWLIST_NAMES,
        "e": ELIGIBLE_POSTS,
        "positives": POSITIVES,
        "pool": NEGATIVE_POOL,
        "s": SPOILERS_D,
        "mc": MONTHLY_COMMUNITY,
        "top": TOP_COMMUNITIES,
        "sets": TOKEN_SETS,
        "lc": LOGGED_COMMENTS,
        "ld": LOGGED_DEDUPLICATED,
        "span_pieces": SPAN_PIECES,
        "phrases": HIDDEN_PHRASES,
        "le": LOGGED_ELIGIBLE_POSTS,
        "examples": EXAMPLES,
        "logged_examples": LOGGED_EXAMPLES,
        "members": COMMUNITY_AUTHORS,
    }
    needs = {
        "c": ["comment_lines"],
        "dup_ids": ["c"],
        "d": ["dup_ids"],
        "p": ["post_lines"],
        "e": ["p", "names"],
        "positives": ["d", "e"],
        "pool": ["d", "e"],
        "s": ["d"],
        "mc": ["s"],
        "top": ["mc"],
        "sets": ["d"],
        "lc": ["c"],
        "ld": ["lc"],
        "span_pieces": ["c"],
        "phrases": ["span_pieces"],
        "le": ["p", "names"],
        "examples": ["d", "e"],
        "logged_examples": ["ld", "le"],
        "members": ["d", "names"],
    }
    ordered: list[str] = []

    def visit(n: str) -> None:
        for m in needs.get(n, []):
            visit(m)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return [(n, table[n]) for n in ordered]


def _q(final: str, *views: str) -> str:
    return chain(_views(*views), final)


def reference_statements() -> dict[str, str]:
    """Query name to DuckDB statement."""
    cc = _COMMENT_COLS
    month_lo, month_hi = "TIMESTAMP '2018-01-01'", "TIMESTAMP '2018-02-01'"
    pairs = _pairs(1, 10)
    return {
        "normalize_comments": _q("SELECT * FROM c", "c"),
        "normalize_posts": _q("SELECT * FROM p", "p"),
        "reject_malformed_comments": _q(
            "SELECT dump_file, line_no, line, reason FROM comment_lines WHERE reason IS NOT NULL", "comment_lines"
        ),
        "reject_malformed_posts": _q(
            "SELECT dump_file, line_no, line, reason FROM post_lines WHERE reason IS NOT NULL", "post_lines"
        ),
        "reject_reason_counts": _q(
            "SELECT kind, dump_file, reason, lines, total_lines FROM ("
            "SELECT 'comments' AS kind, dump_file, reason, count(*) AS lines, "
            "sum(count(*)) OVER (PARTITION BY dump_file) AS total_lines FROM comment_lines GROUP BY dump_file, reason "
            "UNION ALL SELECT 'posts', dump_file, reason, count(*), "
            "sum(count(*)) OVER (PARTITION BY dump_file) FROM post_lines GROUP BY dump_file, reason) "
            "WHERE reason IS NOT NULL",
            "comment_lines",
            "post_lines",
        ),
        "read_allowlist": _q("SELECT name FROM names", "names"),
        "exact_duplicate_ids": _q("SELECT id FROM dup_ids", "dup_ids"),
        "drop_exact_duplicates": _q("SELECT * FROM d", "d"),
        "reload_exported_comments": _q("SELECT * FROM c", "c"),
        "stream_monthly_counts": _q(
            "SELECT date_trunc('month', created) AS month, count(*) AS comments FROM c GROUP BY 1", "c"
        ),
        "ingest_new_comment_dumps": _q(
            "SELECT * FROM c WHERE dump_file NOT IN (SELECT dump_file FROM ingest_log WHERE kind = 'comments')", "c"
        ),
        "ingest_new_post_dumps": _q(
            "SELECT * FROM p WHERE dump_file NOT IN (SELECT dump_file FROM ingest_log WHERE kind = 'posts')", "p"
        ),
        "latest_comment_versions": _q(
            f"SELECT {cc}, versions FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions, {NEWEST} FROM c) WHERE rn = 1",
            "c",
        ),
        "comment_tokens": _q(f"SELECT dump_file, line_no, id, {_TOKENS} AS tokens FROM d", "d"),
        "token_vocabulary": _q(
            "SELECT token, term_count, doc_count, rank FROM (SELECT token, count(*) AS term_count, "
            "count(DISTINCT (dump_file, line_no)) AS doc_count, "
            "CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank "
            f"FROM (SELECT dump_file, line_no, unnest({_TOKENS}) AS token FROM d) GROUP BY token) WHERE rank <= 262144",
            "d",
        ),
        "near_duplicate_pairs": _q(pairs, "sets"),
        "near_duplicate_pairs_loose": _q(_pairs(9, 10), "sets"),
        "near_duplicate_ids": _q(
            f"SELECT DISTINCT unnest([id_a, id_b]) AS id FROM ({pairs})", "sets"
        ),
        "near_duplicate_members": _q(
            f"SELECT * FROM d WHERE id IN (SELECT unnest([id_a, id_b]) FROM ({pairs}))", "sets"
        ),
        "near_dedup": _q(
            f"SELECT * FROM d WHERE id NOT IN (SELECT unnest([id_a, id_b]) FROM ({pairs}))", "sets"
        ),
        "spoiler_comments": _q("SELECT * FROM c WHERE contains_spoiler", "c"),
        "non_spoiler_comments": _q("SELECT * FROM c WHERE NOT contains_spoiler", "c"),
        "allowlisted_comments": _q("SELECT * FROM c WHERE subreddit IN (SELECT name FROM names)", "c", "names"),
        "eligible_posts": _q("SELECT id FROM e", "e"),
        "drop_bot_comments": _q("SELECT * FROM c WHERE author <> 'AutoModerator'", "c"),
        "drop_tombstones": _q(
            "SELECT * FROM c WHERE NOT (author = '[deleted]' AND text IN ('[deleted]', '[removed]'))", "c"
        ),
        "drop_distinguished": _q("SELECT * FROM c WHERE distinguished IS NULL", "c"),
        "min_score_comments": _q("SELECT * FROM c WHERE score >= 3", "c"),
        "drop_empty_link_text": _q(
            "SELECT * FROM c WHERE NOT (starts_with(text, '()[') AND ends_with(text, ']') AND length(text) >= 4)", "c"
        ),
        "comments_in_month": _q(f"SELECT * FROM c WHERE created >= {month_lo} AND created < {month_hi}", "c"),
        "comments_with_tokens": _q(f"SELECT * FROM c WHERE len({_TOKENS}) > 0", "c"),
        "project_dataset": _q("SELECT text, contains_spoiler AS spoiler, permalink, created FROM c", "c"),
        "comments_in_eligible_posts": _q("SELECT * FROM c WHERE post_id IN (SELECT id FROM e)", "c", "e"),
        "negative_pool": _q("SELECT * FROM pool", "pool"),
        "flag_spoilers": _q("SELECT dump_file, line_no, id, contains_spoiler FROM c", "c"),
        "extract_spoiler_spans": _q(
            "SELECT dump_file, line_no, id, CAST(pos - 1 AS INTEGER) AS position, "
            "coalesce(g1[pos], '') || coalesce(g2[pos], '') || coalesce(g4[pos], '') || coalesce(g5[pos], '') AS text, nullif(g3[pos], '') AS topic FROM ("
            f"SELECT dump_file, line_no, id, regexp_extract_all(text, '{_SPAN}', 1) AS g1, "
            f"regexp_extract_all(text, '{_SPAN}', 2) AS g2, regexp_extract_all(text, '{_SPAN}', 3) AS g3, "
            f"regexp_extract_all(text, '{_SPAN}', 4) AS g4, regexp_extract_all(text, '{_SPAN}', 5) AS g5 "
            "FROM c WHERE contains_spoiler) CROSS JOIN LATERAL generate_series(1, len(g1)) AS t(pos)",
            "c",
        ),
        "strip_tags": "SELECT page_id, regexp_replace(html, '(<!--[\\s\\S]*?-->)|</?[A-Za-z][^>]*>', '\\1', 'g') AS text FROM pages",
        "span_topic_counts": _q(
            "SELECT subreddit, topic, count(*) AS spans, count(DISTINCT (dump_file, line_no)) AS comments FROM ("
            f"SELECT dump_file, line_no, subreddit, unnest(regexp_extract_all(text, '{_SPAN}', 3)) AS topic "
            "FROM d WHERE contains_spoiler) WHERE topic <> '' GROUP BY 1, 2",
            "d",
        ),
        "community_spoiler_rates": _q(
            "SELECT subreddit, count(*) AS comments, count(*) FILTER (WHERE contains_spoiler) AS spoiler_comments, "
            "count(*) FILTER (WHERE contains_spoiler) / count(*) AS share FROM d GROUP BY subreddit",
            "d",
        ),
        "most_repeated_texts": _q(
            "SELECT * FROM (SELECT text, count(*) AS rows, count(DISTINCT id) AS ids, count(DISTINCT author) AS authors, "
            "CAST(row_number() OVER (ORDER BY count(*) DESC, text) AS INTEGER) AS rank FROM c GROUP BY text "
            "HAVING count(*) >= 2) WHERE rank <= 100",
            "c",
        ),
        "repeated_comment_ids": _q(
            "SELECT id, count(*) AS rows, count(DISTINCT text) AS texts, count(DISTINCT score) AS scores, "
            "count(DISTINCT dump_file) AS files, count(DISTINCT (author, distinguished, text, gilded, created, "
            "permalink, score, post_id, contains_spoiler, parent_comment_id, subreddit, subreddit_id)) = 1 AS identical "
            "FROM c GROUP BY id HAVING count(*) >= 2",
            "c",
        ),
        "author_activity": _q(
            "SELECT author, count(*) AS comments, count(*) FILTER (WHERE contains_spoiler) AS spoiler_comments, "
            "count(DISTINCT subreddit) AS communities, count(DISTINCT date_trunc('month', created)) AS months, "
            "min(created) AS first_created, max(created) AS last_created, "
            "count(*) FILTER (WHERE contains_spoiler) / count(*) AS share FROM d GROUP BY author",
            "d",
        ),
        "late_comments": _q(
            "SELECT * FROM (SELECT dump_file, line_no, id, created, CAST("
            "(CAST(regexp_extract(dump_file, '-([0-9]{4})-([0-9]{2})-', 1) AS INTEGER) * 12 "
            "+ CAST(regexp_extract(dump_file, '-([0-9]{4})-([0-9]{2})-', 2) AS INTEGER)) "
            "- (year(created) * 12 + month(created)) AS INTEGER) AS months_late FROM c) WHERE months_late > 0",
            "c",
        ),
        "dangling_post_refs": _q(
            "SELECT post_id, count(*) AS comments, count(DISTINCT subreddit) AS subreddits FROM c "
            "WHERE post_id NOT IN (SELECT id FROM p) GROUP BY post_id",
            "c",
            "p",
        ),
        "allowlist_coverage": _q(
            "SELECT name, (SELECT count(*) FROM d WHERE subreddit = name) AS comments, "
            "(SELECT count(*) FROM positives WHERE subreddit = name) AS positives, "
            "(SELECT count(*) FROM pool WHERE subreddit = name) AS pool FROM names",
            "positives",
            "pool",
        ),
        "monthly_counts": _q("SELECT date_trunc('month', created) AS month, count(*) AS count FROM d GROUP BY 1", "d"),
        "monthly_spoiler_counts": _q(
            "SELECT date_trunc('month', created) AS month, count(*) AS count FROM s GROUP BY 1", "s"
        ),
        "monthly_community_counts": _q("SELECT * FROM mc", "mc"),
        "community_counts": _q("SELECT subreddit, count(*) AS count FROM positives GROUP BY 1", "positives"),
        "negative_pool_counts": _q("SELECT subreddit, count(*) AS count FROM pool GROUP BY 1", "pool"),
        "top_communities_per_month": _q("SELECT * FROM top", "top"),
        "leader_communities": _q("SELECT DISTINCT subreddit FROM top", "top"),
        "monthly_matrix": _q(
            "SELECT m.month, l.subreddit, coalesce(mc.count, 0) AS count FROM (SELECT DISTINCT month FROM mc) m "
            "CROSS JOIN (SELECT DISTINCT subreddit FROM top) l LEFT JOIN mc ON mc.month = m.month "
            "AND mc.subreddit = l.subreddit UNION ALL SELECT month, NULL, coalesce(sum(count) FILTER "
            "(WHERE subreddit NOT IN (SELECT subreddit FROM top)), 0) FROM mc GROUP BY month",
            "top",
        ),
        "community_ranking": _q(
            "SELECT subreddit, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) "
            "AS rank FROM s GROUP BY subreddit",
            "s",
        ),
        "community_ranking_for_month": _q(
            "SELECT subreddit, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) "
            f"AS rank FROM s WHERE created >= {month_lo} AND created < {month_hi} GROUP BY subreddit",
            "s",
        ),
        "balance_fractions": _q(
            "SELECT x.subreddit, x.positives, coalesce(y.negatives, 0) AS negatives, "
            "CASE WHEN x.positives > coalesce(y.negatives, 0) THEN 1.0 ELSE x.positives / y.negatives END AS fraction, "
            "x.positives > coalesce(y.negatives, 0) AS short FROM "
            "(SELECT subreddit, count(*) AS positives FROM positives GROUP BY 1) x LEFT JOIN "
            "(SELECT subreddit, count(*) AS negatives FROM pool GROUP BY 1) y ON x.subreddit = y.subreddit",
            "positives",
            "pool",
        ),
        "order_by_time": _q(
            "SELECT *, row_number() OVER (ORDER BY created, id, dump_file, line_no) AS position FROM d", "d"
        ),
        "temporal_split": _q(
            "SELECT d.*, CASE WHEN d.created <= k.c1 THEN 'train' WHEN d.created <= k.c2 THEN 'dev' ELSE 'test' END "
            "AS split FROM d, (SELECT max(created) FILTER (WHERE pos = (SELECT CAST(ceil(0.7 * count(*)) AS BIGINT) FROM d)) AS c1, "
            "max(created) FILTER (WHERE pos = (SELECT CAST(ceil(0.8 * count(*)) AS BIGINT) FROM d)) AS c2 "
            "FROM (SELECT created, row_number() OVER (ORDER BY created) AS pos FROM d)) k",
            "d",
        ),
        "collect_statistics": _q(
            "SELECT date_trunc('month', created) AS month, count(*) AS comments, "
            "count(*) FILTER (WHERE contains_spoiler) AS spoiler_comments FROM d GROUP BY 1",
            "d",
        ),
        "collect_positives": _q("SELECT * FROM positives", "positives"),
        "refresh_deduplicated_comments": _q(
            "SELECT dump_file, line_no, id, 'added' AS change FROM d ANTI JOIN ld USING (dump_file, line_no) UNION ALL "
            "SELECT dump_file, line_no, id, 'removed' FROM ld ANTI JOIN d USING (dump_file, line_no)",
            "d",
            "ld",
        ),
        "refresh_examples": _q(
            "SELECT dump_file, line_no, id, contains_spoiler AS spoiler, 'added' AS change "
            "FROM examples ANTI JOIN logged_examples USING (dump_file, line_no) UNION ALL "
            "SELECT dump_file, line_no, id, contains_spoiler, 'removed' "
            "FROM logged_examples ANTI JOIN examples USING (dump_file, line_no)",
            "examples",
            "logged_examples",
        ),
        "related_communities": _q(
            "SELECT x.subreddit AS subreddit_a, y.subreddit AS subreddit_b, x.authors AS authors_a, y.authors AS authors_b, "
            "x.listed AS listed_a, y.listed AS listed_b, count(*) / sqrt(x.authors * y.authors) AS similarity "
            "FROM members x JOIN members y ON x.author = y.author AND x.subreddit < y.subreddit "
            "GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) / sqrt(x.authors * y.authors) >= 0.1",
            "members",
        ),
        "comments_in_context": _q(
            "SELECT r.dump_file, r.line_no, r.id, r.text, r.contains_spoiler AS spoiler, t.title, u.text AS parent_text "
            "FROM (SELECT * FROM positives UNION ALL SELECT * FROM pool) r "
            f"LEFT JOIN (SELECT id, title, {NEWEST} FROM p) t ON t.id = r.post_id AND t.rn = 1 "
            f"LEFT JOIN (SELECT id, text, {NEWEST} FROM c) u ON u.id = r.parent_comment_id AND u.rn = 1",
            "positives",
            "pool",
        ),
        "token_spoiler_labels": _q(
            "SELECT dump_file, line_no, id, list_transform(labelled, lambda t: t.token) AS tokens, "
            "list_transform(labelled, lambda t: t.hidden) AS hidden FROM (SELECT dump_file, line_no, id, "
            "flatten(list_transform(range(1, len(pieces) + 1), lambda i: list_concat("
            f"list_transform({_TOKENS.replace('text', 'pieces[i]')}, lambda t: {{'token': t, 'hidden': false}}), "
            f"list_transform({_TOKENS.replace('text', 'coalesce(hides[i], chr(32))')}, "
            "lambda t: {'token': t, 'hidden': true})))) AS labelled "
            "FROM span_pieces SEMI JOIN positives USING (dump_file, line_no))",
            "span_pieces",
            "positives",
        ),
        "unmarked_spoilers": _q(
            "SELECT dump_file, line_no, id, count(*) AS phrases, max(size) AS longest FROM "
            f"(SELECT dump_file, line_no, id, ' ' || array_to_string({_TOKENS}, ' ') || ' ' AS plain FROM pool) "
            "JOIN phrases ON contains(plain, ' ' || phrase || ' ') GROUP BY 1, 2, 3",
            "pool",
            "phrases",
        ),
    }
