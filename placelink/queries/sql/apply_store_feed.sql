SELECT source, id, name, latitude, longitude, updated_at, delivery_id FROM ${final_state}
