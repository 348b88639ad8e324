-- Actions with a usable time.
-- uses: actions
SELECT *, acted_at::DATE AS day FROM actions WHERE acted_at IS NOT NULL
