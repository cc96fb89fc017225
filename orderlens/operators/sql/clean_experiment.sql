SELECT * FROM ref_experiment
