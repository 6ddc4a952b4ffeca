-- Distinct trade dates, ascending, a NULL date first.
SELECT DISTINCT data_pregao FROM portfolio_refined ORDER BY data_pregao NULLS FIRST
