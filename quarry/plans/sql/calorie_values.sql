-- with: calorie_tokens
SELECT line_no, pos, value FROM vals
