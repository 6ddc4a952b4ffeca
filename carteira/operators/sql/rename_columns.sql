-- Raw rows with the seven value columns under their refined names.
SELECT segment AS segmento, cod AS codigo_bovespa, asset AS nome_acao, type AS nome_tipo_acao,
       part AS percentual_participacao_acao, partAcum AS percentual_participacao_acumulada,
       theoricalQty AS quantidade_teorica, index_code, ano, mes, dia, landed_at
FROM portfolio_raw
