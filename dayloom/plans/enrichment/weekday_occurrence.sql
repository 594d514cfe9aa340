-- uses: current_entries
WITH days AS (SELECT DISTINCT employee_id, work_date FROM current_entries)
SELECT
    this.employee_id,
    this.work_date,
    (dayofweek(this.work_date) + 1)::TINYINT AS day_of_week,
    count_if(other.work_date <= this.work_date)::TINYINT AS occurrence,
    count_if(other.work_date >= this.work_date)::TINYINT AS occurrence_from_end
FROM days AS this
JOIN days AS other
    ON this.employee_id = other.employee_id
    AND strftime(this.work_date, '%Y %m %a') = strftime(other.work_date, '%Y %m %a')
GROUP BY ALL
