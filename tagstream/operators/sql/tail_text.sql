-- The unmasked text of every post.
SELECT seq, text FROM posts
