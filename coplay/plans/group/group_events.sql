SELECT * FROM typed_events WHERE folder = 'Cycle1-Experiment2'
