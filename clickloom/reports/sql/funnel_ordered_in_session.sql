SELECT *, list_count([step_1_time, step_2_time, step_3_time])::INT AS steps_reached FROM ordered_steps
