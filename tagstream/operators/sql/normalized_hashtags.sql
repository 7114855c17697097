-- Each post's lower-cased hashtags with repeats removed, in order of first appearance.
SELECT seq,
       list_filter(list_transform(hashtags, lambda x: lower(replace(regexp_replace(x, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇'))),
                   lambda x, i: list_position(list_transform(hashtags, lambda y: lower(replace(regexp_replace(y, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i̇'))), x) = i) AS tags
FROM posts
