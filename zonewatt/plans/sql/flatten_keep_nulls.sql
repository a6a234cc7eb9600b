SELECT * FROM unfilled_rows
