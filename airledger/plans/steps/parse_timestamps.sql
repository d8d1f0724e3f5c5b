SELECT record_id, partida_prevista, partida_real, chegada_prevista, chegada_real FROM flights
