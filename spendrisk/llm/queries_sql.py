"""DuckDB SQL equivalents of the exact-result queries in ``queries``."""

_WORD = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATES = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS words
        FROM documents
    ), shingled AS (
        SELECT doc_id, place, n_words,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
            FROM worded)
    ), sets AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, shingle FROM shingled WHERE place = 1 OR place + 4 <= n_words)
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sets a JOIN sets b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
    GROUP BY doc_id"""

_LEDGER = rf"""(
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
        FROM documents
    ), phrases AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    ), covered AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (SELECT * FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?"''”。！？][ \t\r]*$')]) AS n_finished_lines,
        (n_words < 50)::BIGINT
            + 2 * (100 * n_repeat_words > 50 * n_words)::INT
            + 4 * (100 * n_symbols > 10 * n_words)::INT
            + 8 * (100 * len(regexp_extract_all(body, '\p{{Lu}}')) > 60 * n_letters)::INT
            + 16 * (100 * n_dup_lines > 30 * len(lines))::INT
            + 32 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
            + 64 * (100 * n_letters < 60 * word_chars)::INT
            + 128 * (100 * n_finished_lines < 20 * len(lines))::INT AS failure_bits
    FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places FROM covered GROUP BY ALL) USING (doc_id))"""


def _acceptance_predicate(bits: str) -> str:
    return f"(({bits}) & 15 = 0 AND bit_count(({bits}) & 240) <= 1)"


QUALITY_RULE_VERDICTS = f"""
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        failure_bits & 3 > 0 AS base_failed, {_acceptance_predicate("failure_bits")} AS kept, failure_bits
    FROM {_LEDGER}"""

QUALITY_RULE_ABLATIONS = f"""
    SELECT bit, rule,
        count(*) FILTER (failure_bits & (1 << bit) > 0) AS n_failing,
        count(*) FILTER (NOT {_acceptance_predicate("failure_bits")} AND {_acceptance_predicate("failure_bits & ~(1 << bit)")}) AS n_rescued,
        bit_and(failure_bits) FILTER (failure_bits & (1 << bit) > 0) AS implied_bits
    FROM (
        SELECT failure_bits, unnest(range(8))::INT AS bit,
            unnest(['too_short', 'repeated_phrases', 'symbol_heavy', 'shouting',
                    'repeated_lines', 'odd_word_length', 'few_letters', 'unfinished_lines']) AS rule
        FROM {_LEDGER})
    GROUP BY bit, rule"""
