"""DuckDB SQL reference implementations of some of the jobs. Used only by the tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

# The columns of `language_model_scores` that do not depend on sampling.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWERCASE_WORDS_SQL}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
corpus AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY doc_id, held_out, train_tokens
"""

REPEAT_REMOVAL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data, strlen(coalesce(text, '')) AS n_bytes FROM documents),
places AS (SELECT doc_id, data, unnest(range(1, n_bytes + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, data[place:place] AS byte, data[place:place + 199] AS content FROM places),
counted AS (
    SELECT doc_id, place, byte, octet_length(content) = 200 AND count(*) OVER (PARTITION BY md5(content)) > 1 AS twice
    FROM windows
),
covered AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM counted
),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_bytes
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM texts),
repeated AS (
    SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals, len(regexp_extract_all(body, '[0-9]')) AS n_digits
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= n_lines
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * n_capitals <= 4 * word_chars AND 2 * n_digits <= word_chars AS kept
FROM counts
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM texts WHERE len(words) > 0
),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n FROM shingles l JOIN shingles r USING (shingle) GROUP BY a, b
),
links AS (
    SELECT a, b FROM shared JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * n >= 90 * (l.n_shingles + r.n_shingles - n)
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
