-- How often untried pairs would have converted and their mean modelled probability.
SELECT count(*)::BIGINT AS n, avg(potential_outcome) AS would_convert_rate, avg(potential_conversion_probability) AS mean_probability,
       sum(potential_revenue) AS total_potential_revenue
FROM counterfactual
