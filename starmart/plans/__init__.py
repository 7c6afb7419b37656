"""Star loads, reports and jobs, as lazy DataFrame plans."""
