WITH lines AS (SELECT unnest(regexp_split_to_array(text, '[\r\n]')) AS line FROM documents),
     words AS (SELECT unnest(string_split(line, ' ')) AS word FROM lines WHERE line <> '')
SELECT word, count(*) AS occurrences FROM words GROUP BY word
