SELECT * FROM {{records}}
