WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(amount), 0)::BIGINT AS revenue,
           count(DISTINCT sls_ord_num) AS order_count
    FROM extract_lines
    WHERE order_date IS NOT NULL
    GROUP BY 1)
SELECT this.*,
       (sum(other.revenue) FILTER (year(other.order_month) = year(this.order_month)))::BIGINT AS ytd_revenue,
       sum(other.revenue) FILTER (date_diff('month', other.order_month, this.order_month) < 3) / 3 AS moving_average,
       max((this.revenue - other.revenue) / nullif(other.revenue, 0))
           FILTER (date_diff('month', other.order_month, this.order_month) = 12) AS yoy_growth
FROM months AS this JOIN months AS other ON other.order_month <= this.order_month
GROUP BY 1, 2, 3
