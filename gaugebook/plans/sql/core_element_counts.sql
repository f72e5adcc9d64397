SELECT element, count(*) AS observation_count FROM observations JOIN core_elements USING (element) GROUP BY element
