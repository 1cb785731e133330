SELECT DISTINCT city FROM clean
