"""Graph analysis of collaboration on ideas and of conflicts of interest in reviews."""
