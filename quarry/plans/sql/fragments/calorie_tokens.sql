-- Numeric tokens of the comma-separated calorie lines, with 1-based positions.
WITH toks AS (
    SELECT line_no, CAST(t.pos AS INTEGER) AS pos, regexp_replace(t.tok, '^\s+|\s+$', '', 'g') AS tok
    FROM calorie_lines,
         LATERAL (SELECT unnest(string_split(line, ',')) AS tok,
                         generate_subscripts(string_split(line, ','), 1) AS pos) t
),
vals AS (
    SELECT line_no, pos, CAST(tok AS DOUBLE) AS value FROM toks
    WHERE regexp_full_match(tok, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
