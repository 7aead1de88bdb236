"""DuckDB equivalents of the queries in :mod:`clickledger.llm.queries` that can be expressed in SQL."""

from clickledger.llm.queries import SHARDS

_CRC32_POLYNOMIAL = 0xEDB88320

_CRC32 = f"""
xor(list_reduce(
    [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(coalesce(text, ''))), '..')],
    lambda crc, byte: xor(crc >> 8, remainders[(xor(crc, byte) & 255) + 1]),
    4294967295::BIGINT
), 4294967295)"""

BALANCED_SHARDS_SQL = f"""
WITH checksum_table AS (
    SELECT [
        list_reduce(range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * {_CRC32_POLYNOMIAL}), byte)
        FOR byte IN range(256)
    ] AS remainders
), sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size, {_CRC32} AS text_crc32 FROM documents, checksum_table
), cut AS (
    SELECT *, 'bytes' AS law,
        ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INT AS grown_shard FROM cut
"""

QUALITY_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (
        base_failed
        OR 100 * n_symbols > 25 * n_words
        OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR 100 * n_dup_lines > 50 * len(lines)
        OR 100 * length(regexp_replace(body, '[\pL\pM\x20\x09-\x0D]+', '', 'g')) > 40 * word_chars
        OR 100 * len(regexp_extract_all(body, '\p{Lu}')) > 60 * word_chars
        OR 100 * len(regexp_extract_all(body, chr(65533))) > word_chars
        OR regexp_matches(body, '[Ll]orem ipsum')
    ) AS kept
FROM parts LEFT JOIN repeats USING (doc_id)
"""
