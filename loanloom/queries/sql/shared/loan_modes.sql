-- uses: describe_categorical
SELECT map(list(column_name), list(top_value)) AS usual FROM describe_categorical
