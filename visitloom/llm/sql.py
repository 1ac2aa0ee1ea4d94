"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify the results."""

from visitloom.llm.quality_rules import BOILERPLATE_PHRASES, NAVIGATION_LABELS

_TEXTS = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS n FROM texts
)"""


def _windows_cte(length: int) -> str:
    window_spec = f"PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING"
    return f"""windows AS (
    SELECT row_no, doc_id, start, string_agg(word, ' ') OVER ({window_spec}) AS passage
    FROM words QUALIFY start + {length} <= n
)"""


DEDUPLICATED_PASSAGES = f"""
WITH {_TEXTS}, {_windows_cte(20)},
later AS (
    SELECT row_no, start FROM windows QUALIFY rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST, start) > 1
),
removed AS (SELECT DISTINCT row_no, unnest(range(start, start + 20)) AS start FROM later),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY start) AS rest
    FROM words ANTI JOIN removed USING (row_no, start) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)"""

QUALITY_VERDICTS = rf"""
WITH {_TEXTS}, {_windows_cte(5)},
repeated AS (SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY row_no
),
lines AS (
    SELECT row_no, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT row_no, string_split(body, chr(10)) AS parts FROM texts)
),
judged AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n, greatest(1, n / 5) AS allowed, CASE
        WHEN n = 0 THEN NULL
        WHEN n <= 30 AND regexp_matches(line, '(?i)\b({"|".join(BOILERPLATE_PHRASES)})\b') THEN 'boilerplate'
        WHEN regexp_full_match(line, '(?i)[\s\v\pP]*({"|".join(NAVIGATION_LABELS)})[\s\v\pP]*') THEN 'navigation'
        WHEN len(regexp_extract_all(line, '\||[\s\v][>»›·•/][\s\v]')) > allowed THEN 'navigation'
        WHEN len(regexp_extract_all(line, '[#*$%&<>=~^]{{2,}}|[!?]{{2,}}')) > allowed THEN 'punctuation'
        WHEN NOT regexp_matches(line, '[.!?…؟।]["''”’»)\]]{{0,3}}([\s\v]|$)|[。！？]') THEN 'punctuation'
    END AS fault
    FROM lines
),
per_text AS (
    SELECT row_no,
        count(*) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS n_dup_lines,
        count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
        count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
        coalesce(sum(n) FILTER (fault IS NOT NULL), 0)::BIGINT AS n_lost_words,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (fault IS NULL), '') AS clean_text
    FROM judged GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * n_lost_words <= 30 * n_words AS kept,
    n_boilerplate_lines, n_navigation_lines, n_punctuation_lines, n_lost_words, clean_text
FROM texts JOIN per_text USING (row_no) LEFT JOIN repeats USING (row_no)"""
