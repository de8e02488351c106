SELECT * FROM pivoted
