-- uses: lines
SELECT DISTINCT batch_label, country, period FROM lines
