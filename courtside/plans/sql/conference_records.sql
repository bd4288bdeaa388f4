SELECT * FROM {{records}} WHERE conference_id = 10
