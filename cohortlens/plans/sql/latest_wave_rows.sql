-- All rows of the newest graduate-survey wave.
SELECT * FROM grad_survey WHERE wave = (SELECT max(wave) FROM grad_survey)
