-- Searches for something, with the keyword normalized.
-- uses: actions
SELECT *, regexp_replace(trim(lower(search_keyword), ' '), ' +', ' ', 'g') AS keyword
FROM actions
WHERE kind = 'search' AND keyword <> ''
