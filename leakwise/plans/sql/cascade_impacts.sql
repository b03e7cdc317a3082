SELECT * FROM cascade_full
