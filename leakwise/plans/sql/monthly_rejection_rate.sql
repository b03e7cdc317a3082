SELECT month, avg(rejection_rate) AS rejection_rate FROM leak GROUP BY month
