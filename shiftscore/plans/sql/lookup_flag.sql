SELECT record_key, subcategory, flagged FROM facts WHERE dataset = 'findings'
