SELECT userid, browse, funnel, pay, pay / (browse + 1) AS pay_ratio, funnel / (browse + 1) AS funnel_ratio
FROM (SELECT userid,
        count(*) FILTER (WHERE actionType BETWEEN 1 AND 4) AS browse,
        count(*) FILTER (WHERE actionType BETWEEN 5 AND 9) AS funnel,
        count(*) FILTER (WHERE actionType = 9) AS pay
      FROM app_actions GROUP BY userid)
