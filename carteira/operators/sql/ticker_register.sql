-- Each ticker's latest clean company name, share type and segment.
WITH r AS (SELECT *, nullif(trim(nfc_normalize(nome_acao), ' '), '') AS clean FROM portfolio_refined WHERE codigo_bovespa IS NOT NULL),
stock AS (SELECT codigo_bovespa, count(DISTINCT nome_acao) AS n_spellings FROM r GROUP BY 1),
name AS (SELECT codigo_bovespa, clean AS company FROM r WHERE clean IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY codigo_bovespa ORDER BY data_pregao DESC, clean) = 1),
kind AS (SELECT codigo_bovespa, nome_tipo_acao FROM r WHERE nome_tipo_acao IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY codigo_bovespa ORDER BY data_pregao DESC, nome_tipo_acao) = 1),
seg AS (SELECT codigo_bovespa, segmento FROM r WHERE segmento IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY codigo_bovespa ORDER BY data_pregao DESC, segmento) = 1)
SELECT codigo_bovespa, company, nome_tipo_acao, segmento, n_spellings,
       CASE WHEN company IS NOT NULL THEN count(*) OVER (PARTITION BY company) END AS n_company_tickers
FROM stock LEFT JOIN name USING (codigo_bovespa) LEFT JOIN kind USING (codigo_bovespa) LEFT JOIN seg USING (codigo_bovespa)
