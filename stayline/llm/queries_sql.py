"""DuckDB reference SQL for the corpus query results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BASE_STATISTICS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL.format("whole")} AS words,
            list_filter(string_split(whole, chr(10)), lambda line: len({_WORDS_SQL.format("line")}) > 0) AS lines
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), triples AS (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
        FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place) AS places
        FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

# Requires a held_out table with the ids of the documents excluded from training.
WORD_COUNT_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_SQL)}, '')) AS token FROM documents
    ), counts AS (
        SELECT token, count(*) AS seen FROM tokens WHERE doc_id NOT IN (SELECT doc_id FROM held_out) GROUP BY token
    )
    SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen) FROM counts) AS train_tokens,
        sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id"""

DEDUPLICATED_LINES_SQL = """
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ), filled AS (
        SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM lines WHERE content != ''
    ), windows AS (
        SELECT doc_id, number AS opening, lead(number, 2) OVER along AS closing,
            [content, lead(content, 1) OVER along, lead(content, 2) OVER along] AS contents
        FROM filled WINDOW along AS (PARTITION BY doc_id ORDER BY number)
    ), later AS (
        SELECT * FROM windows WHERE closing IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opening) > 1
    ), gone AS (
        SELECT DISTINCT doc_id, unnest(generate_series(opening, closing)) AS number, TRUE AS removed FROM later
    ), rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text,
            count(removed) AS removals
        FROM lines LEFT JOIN gone USING (doc_id, number) GROUP BY doc_id
    )
    SELECT doc_id, rebuilt.text, coalesce(removals, 0) AS n_removed_lines
    FROM documents LEFT JOIN rebuilt USING (doc_id)"""
