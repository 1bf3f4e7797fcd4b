"""The layers, layer jobs, reports, load-test copies, tuning workload and learned reports."""
