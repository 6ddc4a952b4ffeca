-- The export read back as text: dates as yyyy-MM-dd, decimals in plain notation with their scale.
SELECT strftime(data_pregao, '%Y-%m-%d') AS data_pregao, nome_acao,
       CAST(percentual_participacao_acao AS VARCHAR) AS percentual_participacao_acao,
       CAST(quantidade_teorica AS VARCHAR) AS quantidade_teorica
FROM portfolio_refined
