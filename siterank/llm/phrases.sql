-- The phrases of each language, from counts of all word sequences.
WITH pieces AS (
  SELECT row_number() OVER () AS piece, lang, piece_text
  FROM (SELECT coalesce(lang, 'und') AS lang,
               unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece_text
        FROM documents)
), lists AS (
  SELECT lang, regexp_extract_all(piece_text, '[^\x20\x09]+') AS words FROM pieces
), runs AS (
  SELECT lang, words[i : i + k - 1] AS run
  FROM lists, range(1, 6) AS sizes(k), LATERAL (SELECT unnest(range(1, len(words) - k + 2)) AS i)
), counts AS (
  SELECT lang, run, count(*) AS a FROM runs GROUP BY ALL
), sizes AS (
  SELECT lang, sum(a) AS n FROM counts WHERE len(run) = 1 GROUP BY lang
), candidates AS (
  SELECT * FROM counts WHERE len(run) > 1 AND a >= 100
), kept AS (
  SELECT * FROM candidates c
  WHERE NOT EXISTS (
    SELECT 1 FROM candidates o
    WHERE o.lang = c.lang AND len(o.run) > len(c.run) AND o.a >= c.a
      AND contains(' ' || array_to_string(o.run, ' ') || ' ', ' ' || array_to_string(c.run, ' ') || ' '))
), cuts AS (
  SELECT c.lang, c.run, c.a, k, l.a AS l, r.a AS r, n,
         (1000::HUGEINT * c.a * n) // (l.a::HUGEINT * r.a) AS score
  FROM kept c, range(1, 5) AS places(k), counts l, counts r, sizes s
  WHERE k < len(c.run) AND l.lang = c.lang AND r.lang = c.lang AND s.lang = c.lang
    AND l.run = c.run[1 : k] AND r.run = c.run[k + 1 :]
), lowest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, run ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(array_to_string(run, ' '))) AS rank,
       array_to_string(run, ' ') AS phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM lowest QUALIFY rank <= 2000
