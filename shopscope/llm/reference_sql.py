"""DuckDB SQL stating what some corpus queries return, over a view of each table."""

# Every phrase of up to four words is listed and counted.
COMMON_PHRASES = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), split AS (
  SELECT lang, row_number() OVER () AS piece, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces
), sizes AS (
  SELECT lang, sum(len(words)) AS n FROM split GROUP BY lang
), words AS (
  SELECT lang, piece, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
  SELECT lang, [word, lead(word, 1) OVER piece, lead(word, 2) OVER piece, lead(word, 3) OVER piece] AS words
  FROM words WINDOW piece AS (PARTITION BY piece ORDER BY place)
), counts AS (
  SELECT lang, size, words[:size] AS phrase, count(*) AS f
  FROM windows, (SELECT unnest([1, 2, 3, 4]) AS size) WHERE words[size] IS NOT NULL GROUP BY ALL HAVING f >= 30
), cuts AS (
  SELECT c.lang, c.phrase, c.f AS a, l.size AS cut, l.f AS l, r.f AS r,
         (c.f::HUGEINT * 2000000) // (l.f::HUGEINT + r.f) AS score
  FROM counts c
  JOIN counts l ON l.lang = c.lang AND l.size < c.size AND l.phrase = c.phrase[1:l.size]
  JOIN counts r ON r.lang = c.lang AND r.size = c.size - l.size AND r.phrase = c.phrase[l.size + 1:]
), best AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
), inner_phrases AS (
  SELECT lang, phrase[first:first + inner_size - 1] AS phrase, max(f) AS longer
  FROM (SELECT *, unnest(range(1, size - inner_size + 2)) AS first
        FROM (SELECT *, unnest(range(2, size)) AS inner_size FROM counts WHERE size > 2))
  GROUP BY ALL
), ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.lang ORDER BY score DESC, a DESC, array_to_string(b.phrase, ' ')) AS rank
  FROM best b LEFT JOIN inner_phrases i ON i.lang = b.lang AND i.phrase = b.phrase
  WHERE i.longer IS NULL OR 100 * i.longer < 80 * b.a
)
SELECT lang, rank, array_to_string(phrase, ' ') AS phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN sizes USING (lang) WHERE rank <= 2000
"""
