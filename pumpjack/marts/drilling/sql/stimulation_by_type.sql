-- uses: stimulations
SELECT stimulation_type, year(start_date)::INT AS year, count(*) AS treatments,
    avg(stages) AS stages_per_treatment, avg(proppant_lb / nullif(stages, 0)) AS proppant_per_stage,
    avg(proppant_lb / nullif(treated_ft, 0)) AS proppant_per_ft, avg(cost / nullif(stages, 0)) AS cost_per_stage
FROM stimulations
GROUP BY ALL
