WITH posts AS (
    SELECT author, date_trunc('week', day)::DATE AS week FROM @earliest_posts WHERE author IS NOT NULL
), cohorts AS (
    SELECT author, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM posts GROUP BY author
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT author) AS active_authors, cohort_size,
       active_authors / cohort_size AS retention
FROM posts JOIN cohorts USING (author)
GROUP BY cohort_week, weeks_later, cohort_size
