"""Reference SQL (DuckDB dialect) shared by the queries' own statements.

The statements beside each query state what it returns, over the tables
registered as views under their own names; they are built from the pieces
here: which listed entries are accepted files, how content is decoded and
how text is split into tokens.
"""

# Accepted files of both roots, with split, class, file name and depth, over
# a listing relation given as {source}.
ACCEPTED_FILES_TEMPLATE_SQL = """
WITH entries AS (
  SELECT DISTINCT path, modified, length, content FROM {source}
), laid AS (
  SELECT *, CASE WHEN starts_with(path, 'file:/data/corpus/train/') THEN 'file:/data/corpus/train'
                 WHEN starts_with(path, 'file:/data/corpus/test/') THEN 'file:/data/corpus/test' END AS root
  FROM entries
), parts AS (
  SELECT *, regexp_extract(root, '[^/]+$') AS split,
         string_split(substr(path, length(root) + 2), '/') AS segs
  FROM laid WHERE root IS NOT NULL
), named AS (
  SELECT *, len(segs) AS depth, segs[-1] AS file_name,
         CASE WHEN len(segs) = 2 THEN segs[1] END AS dir_name
  FROM parts
), judged AS (
  SELECT *, CASE
      WHEN depth > 2 THEN 'nested'
      WHEN starts_with(file_name, '.') OR starts_with(file_name, '_')
        OR coalesce(starts_with(dir_name, '.') OR starts_with(dir_name, '_'), false) THEN 'hidden'
      WHEN ends_with(file_name, '._COPYING_') THEN 'partial'
      WHEN content IS NULL THEN 'unreadable' END AS reason
  FROM named
), accepted AS (
  SELECT path, split, coalesce(dir_name, split) AS doc_class, dir_name, file_name, modified, length, content
  FROM judged WHERE reason IS NULL
)
"""

# Accepted files of the stored listing.
ACCEPTED_FILES_SQL = ACCEPTED_FILES_TEMPLATE_SQL.format(source="corpus_files")

# Decoding in SQL: CTEs appended to a query that defines ``docs(id, content)``;
# they define ``decoded(id, text)``. Valid UTF-8 is decoded directly; other
# content byte by byte: a lead byte and the valid continuation bytes after it
# (at most three) form one unit, a complete unit is one character and an
# incomplete one (a maximal subpart) or a stray byte is one U+FFFD.
DECODED_CTES_SQL = """
, bad AS (
  SELECT id, content FROM docs WHERE try(decode(content)) IS NULL
), bad_bytes AS (
  SELECT id, content, i, ('0x' || substr(hex(content), 2 * i - 1, 2))::INTEGER AS b
  FROM (SELECT id, content, unnest(range(1, octet_length(content) + 1)) AS i FROM bad)
), bad_seq AS (
  SELECT *, lead(b, 1) OVER w AS b1, lead(b, 2) OVER w AS b2, lead(b, 3) OVER w AS b3,
    CASE WHEN b BETWEEN 194 AND 223 THEN 2 WHEN b BETWEEN 224 AND 239 THEN 3
         WHEN b BETWEEN 240 AND 244 THEN 4 ELSE 0 END AS seq_len,
    CASE WHEN b = 224 THEN 160 WHEN b = 240 THEN 144 ELSE 128 END AS lo1,
    CASE WHEN b = 237 THEN 159 WHEN b = 244 THEN 143 ELSE 191 END AS hi1
  FROM bad_bytes WINDOW w AS (PARTITION BY id ORDER BY i)
), bad_runs AS (
  SELECT *, CASE
      WHEN seq_len = 0 OR NOT coalesce(b1 BETWEEN lo1 AND hi1, false) THEN 0
      WHEN seq_len = 2 OR NOT coalesce(b2 BETWEEN 128 AND 191, false) THEN 1
      WHEN seq_len = 3 OR NOT coalesce(b3 BETWEEN 128 AND 191, false) THEN 2
      ELSE 3 END AS k
  FROM bad_seq
), bad_units AS (
  SELECT *, coalesce(max(CASE WHEN seq_len > 0 THEN i + k END)
      OVER (PARTITION BY id ORDER BY i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) >= i AS inside
  FROM bad_runs
), bad_text AS (
  SELECT id, string_agg(CASE
      WHEN b < 128 THEN chr(b)
      WHEN seq_len > 0 AND k = seq_len - 1 THEN decode(unhex(substr(hex(content), 2 * i - 1, 2 * seq_len)))
      ELSE chr(65533) END, '' ORDER BY i) AS text
  FROM bad_units WHERE NOT inside GROUP BY id
), decoded AS (
  SELECT id, decode(content) AS text FROM docs WHERE try(decode(content)) IS NOT NULL
  UNION ALL SELECT id, text FROM bad_text
)
"""

# Tokens in SQL: defines ``toks(id, tokens)`` from ``decoded``. RE2's \s lacks
# the vertical tab, hence [\s\x0B].
TOKENS_CTES_SQL = r"""
, toks AS (
  SELECT id, CASE WHEN text = '' THEN ['']
      WHEN NOT regexp_matches(text, '[^\s\x0B]') THEN []::VARCHAR[]
      ELSE regexp_split_to_array(regexp_replace(text, '[\s\x0B]+$', ''), '[\s\x0B]+') END AS tokens
  FROM decoded
)
"""
