SELECT campaign_id,
       count(*) FILTER (treated) AS treatment_customers,
       count(*) FILTER (NOT treated) AS control_customers,
       avg(sign(orders)) FILTER (treated) AS treatment_conversion,
       avg(sign(orders)) FILTER (NOT treated) AS control_conversion,
       avg(spent) FILTER (treated) AS treatment_revenue,
       avg(spent) FILTER (NOT treated) AS control_revenue,
       treatment_revenue - control_revenue AS revenue_uplift,
       sqrt(var_samp(spent) FILTER (treated) / treatment_customers
            + var_samp(spent) FILTER (NOT treated) / control_customers) AS standard_error,
       avg(spent - spent_before) FILTER (treated) - avg(spent - spent_before) FILTER (NOT treated)
           AS diff_in_diff
FROM member_outcomes
GROUP BY campaign_id
