-- The saved conditions that are JSON objects, with blank bounds as nulls.
SELECT
    condition_id,
    CASE WHEN regexp_matches(saved ->> 'startDate', '\S') THEN saved ->> 'startDate' END AS since,
    CASE WHEN regexp_matches(saved ->> 'endDate', '\S') THEN saved ->> 'endDate' END AS until,
    saved ->> 'targetPageFlow' AS flow
FROM (SELECT *, CASE WHEN json_valid(params) THEN params::JSON END AS saved FROM report_condition)
WHERE json_type(saved) = 'OBJECT'
