SELECT * FROM (VALUES ('milk', 'Mlék'), ('bread', 'Chléb')) AS listed(staple, prefix)
