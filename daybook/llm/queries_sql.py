"""DuckDB SQL for the corpus queries whose full result can be computed without a model."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _ten_word_windows_sql(table: str, key: str) -> str:
    """Build a subquery with a window of up to ten words starting at each position (``place``)."""
    return f"""(
    SELECT {key}, n_words, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT {key}, text_no, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(len(words))) AS place
          FROM (SELECT {key}, row_number() OVER () AS text_no, {_WORDS_SQL} AS words FROM {table})))"""


BENCHMARK_CONTAMINATION = f"""
WITH windows AS (
    SELECT DISTINCT item_id, ahead AS passage FROM {_ten_word_windows_sql("benchmark", "item_id")}
    WHERE len(ahead) = least(n_words, 10)
), passages AS (
    SELECT doc_id, place, ahead[1:width] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS width
          FROM {_ten_word_windows_sql("documents", "doc_id")})
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item_id) AS items_hit,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len({_WORDS_SQL}) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items_hit, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""
