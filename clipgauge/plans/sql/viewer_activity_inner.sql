SELECT user_id, user_name, action_type, action_date FROM viewers JOIN viewer_actions USING (user_id)
