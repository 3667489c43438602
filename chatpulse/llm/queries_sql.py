"""DuckDB SQL for the corpus query results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

#: Computes the exact-match columns of ``license_labels``.
EXACT_LICENSE_LABELS = rf"""
WITH phrases(phrase, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
        (['general', 'public', 'license'], 'gpl')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS place
    FROM split JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""
