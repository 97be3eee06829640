-- uses: yearly_amounts
SELECT relation, unnest(['view', 'table']) AS object_kind, year_id, n_rows, amount_sum
FROM yearly_amounts
