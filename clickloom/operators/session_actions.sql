-- Timed actions that belong to a session.
-- uses: timed_actions
SELECT * FROM timed_actions WHERE session_id <> ''
