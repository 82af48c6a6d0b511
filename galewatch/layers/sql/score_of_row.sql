-- An expression: the row's risk score.
list_sum({{points_of_row}})
