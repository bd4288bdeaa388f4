SELECT * FROM {{records}} WHERE sport IN ('wbb', 'mbb')
