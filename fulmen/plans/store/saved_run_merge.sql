-- include: saved_time_order
