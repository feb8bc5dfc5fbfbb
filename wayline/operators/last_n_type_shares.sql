-- Within each user's k newest actions (k = 1..5, rank 1 the newest by (actionTime, seq)):
-- each type's share of the window and of all users' same-type events in their k-windows.
WITH ranked AS (
    SELECT userid, actionType,
           row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, seq DESC) AS rk
    FROM app_actions
), win AS (
    SELECT r.userid, t.k, r.actionType FROM ranked r, range(1, 6) t(k) WHERE r.rk <= t.k
), sizes AS (
    SELECT userid, k, count(*) AS w FROM win GROUP BY userid, k
), cnt AS (
    SELECT userid, k, actionType, count(*) AS n FROM win GROUP BY userid, k, actionType
), tot AS (
    SELECT k, actionType, count(*) AS tot FROM win GROUP BY k, actionType
), grid AS (
    SELECT s.userid, s.k, ty.t AS actionType, s.w FROM sizes s, range(1, 10) ty(t)
)
SELECT g.userid, CAST(g.k AS INTEGER) AS k, CAST(g.actionType AS INTEGER) AS actionType,
       c.n / g.w AS person_pct, c.n / tt.tot AS tol_pct
FROM grid g
LEFT JOIN cnt c ON c.userid = g.userid AND c.k = g.k AND c.actionType = g.actionType
LEFT JOIN tot tt ON tt.k = g.k AND tt.actionType = g.actionType
